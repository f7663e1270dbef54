SELECT * FROM located_records
