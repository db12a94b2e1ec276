SELECT * EXCLUDE (raw, reasons, decision, precedence), reasons[1] AS error_reason
FROM customs_checked
