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
)
SELECT id AS category_id, name AS category FROM keys WHERE column_name = 'category'
