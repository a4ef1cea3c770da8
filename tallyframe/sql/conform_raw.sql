SELECT source_file, row_seq, kind, date AS txn_date, payee, coalesce(category, '') AS category, description,
       coalesce(envelope, '') AS envelope, amount
FROM parsed_rows
