SELECT * EXCLUDE (source_file, landed_at, raw, reasons) FROM movements_checked
