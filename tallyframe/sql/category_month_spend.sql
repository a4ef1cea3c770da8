WITH v AS (
  SELECT 'expense' AS table_name, unnest(['payee', 'category', 'envelope']) AS column_name,
         unnest([payee, category, envelope]) AS value FROM raw_expense
  UNION ALL
  SELECT 'income', unnest(['payee', 'category', 'envelope']), unnest([payee, category, envelope]) FROM raw_income
), recurring AS (
  SELECT table_name, column_name, trim(value) AS name FROM v
  WHERE value IS NOT NULL AND NOT contains(value, ',')
    AND (column_name <> 'category' OR regexp_matches(value, '^[A-ZА-Я]'))
  GROUP BY ALL HAVING count(*) > 1
), members AS (
  SELECT DISTINCT column_name, name FROM recurring
), keys AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY name) AS INT) AS id, name
  FROM members
), dim_payee AS (SELECT id AS payee_id, name AS payee FROM keys WHERE column_name = 'payee'),
dim_category AS (SELECT id AS category_id, name AS category FROM keys WHERE column_name = 'category'),
dim_envelope AS (SELECT id AS envelope_id, name AS envelope FROM keys WHERE column_name = 'envelope'),
fact_expense AS (
  SELECT r.txn_date, p.payee_id, c.category_id, e.envelope_id, r.amount FROM raw_expense r
  LEFT JOIN dim_payee p ON r.payee = p.payee
  LEFT JOIN dim_category c ON split_part(r.category, ', ', 1) = c.category
  LEFT JOIN dim_envelope e ON r.envelope = e.envelope
), fact_income AS (
  SELECT r.txn_date, p.payee_id, c.category_id, e.envelope_id, r.amount FROM raw_income r
  LEFT JOIN dim_payee p ON r.payee = p.payee
  LEFT JOIN dim_category c ON split_part(r.category, ', ', 1) = c.category
  LEFT JOIN dim_envelope e ON r.envelope = e.envelope
)
SELECT CAST(year(f.txn_date) AS INT) AS txn_year, CAST(month(f.txn_date) AS INT) AS txn_month, d.category,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS amount, count(*) AS rows
FROM fact_expense f LEFT JOIN dim_category d USING (category_id) GROUP BY ALL
