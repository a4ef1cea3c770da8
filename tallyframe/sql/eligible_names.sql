WITH v AS (
  SELECT 'expense' AS table_name, unnest(['payee', 'category', 'envelope']) AS column_name,
         unnest([payee, category, envelope]) AS value FROM raw_expense
  UNION ALL
  SELECT 'income', unnest(['payee', 'category', 'envelope']), unnest([payee, category, envelope]) FROM raw_income
)
SELECT table_name, column_name, value, count(*) AS rows FROM v
WHERE value IS NOT NULL AND NOT contains(value, ',')
  AND (column_name <> 'category' OR regexp_matches(value, '^[A-ZА-Я]'))
GROUP BY ALL
