WITH c AS (
  SELECT source_file, row_seq, kind, date AS txn_date, coalesce(category, '') AS category,
         coalesce(envelope, '') AS envelope, amount
  FROM parsed_rows
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, kind, txn_date, category, envelope, amount
                                             ORDER BY row_seq DESC) AS rn FROM c) WHERE rn = 1
)
SELECT source_file, row_seq, kind, 'txn_date_not_null' AS rule FROM d WHERE txn_date IS NULL
UNION ALL SELECT source_file, row_seq, kind, 'amount_not_null' FROM d WHERE amount IS NULL
UNION ALL SELECT source_file, row_seq, kind, 'source_file_not_null' FROM d WHERE source_file IS NULL
