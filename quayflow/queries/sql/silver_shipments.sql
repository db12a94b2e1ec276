SELECT * EXCLUDE (raw, reasons), reasons[1] AS error_reason FROM shipments_checked
