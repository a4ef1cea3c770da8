SELECT *, 'raw.expense' AS target_table FROM parsed_rows WHERE kind = 'expense'
