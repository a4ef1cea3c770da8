SELECT source_file, row_seq, amount FROM parsed_rows WHERE amount <= 0
