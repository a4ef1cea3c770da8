SELECT source_file, row_seq, 'date' AS column_name FROM parsed_rows WHERE date IS NULL
UNION ALL
SELECT source_file, row_seq, 'amount' FROM parsed_rows WHERE amount IS NULL
