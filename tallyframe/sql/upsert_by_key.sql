WITH b AS (
  SELECT date AS txn_date, payee, coalesce(category, '') AS category, description, coalesce(envelope, '') AS envelope,
         amount, source_file, row_seq
  FROM parsed_rows WHERE kind = 'expense' AND date IS NOT NULL AND amount IS NOT NULL
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_date, category, envelope, amount
                                             ORDER BY source_file DESC, row_seq DESC) AS rn FROM b) WHERE rn = 1
), t AS (SELECT DISTINCT * FROM raw_expense)
SELECT coalesce(last.txn_date, t.txn_date) AS txn_date,
       CASE WHEN last.txn_date IS NOT NULL THEN last.payee ELSE t.payee END AS payee,
       coalesce(last.category, t.category) AS category,
       CASE WHEN last.txn_date IS NOT NULL THEN last.description ELSE t.description END AS description,
       coalesce(last.envelope, t.envelope) AS envelope,
       coalesce(last.amount, t.amount) AS amount,
       CASE WHEN last.txn_date IS NOT NULL THEN last.source_file ELSE t.source_file END AS source_file,
       coalesce(t.loaded_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS loaded_at
FROM t FULL OUTER JOIN last
  ON t.txn_date = last.txn_date AND t.category = last.category AND t.envelope = last.envelope AND t.amount = last.amount
