SELECT * FROM raw_expense WHERE source_file NOT IN (SELECT DISTINCT source_file FROM parsed_rows)
