WITH c AS (
  SELECT source_file, row_seq, kind, date AS txn_date, payee, coalesce(category, '') AS category, description,
         coalesce(envelope, '') AS envelope, amount
  FROM parsed_rows
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, kind, txn_date, category, envelope, amount
                               ORDER BY row_seq DESC) AS rn
  FROM c
)
SELECT source_file, row_seq, kind, txn_date, payee, category, description, envelope, amount FROM r WHERE rn = 1
