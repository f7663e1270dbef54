SELECT * FROM unified_records
