WITH raw AS (
    SELECT 'expense' AS table_name, * FROM raw_expense UNION ALL BY NAME SELECT 'income' AS table_name, * FROM raw_income
), named AS (
    SELECT *, translate(lower(regexp_replace(payee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'ĸё', 'ке') AS who FROM raw WHERE payee IS NOT NULL
), counted AS (
    SELECT table_name, txn_date, who, amount, source_file, count(*) AS n FROM named GROUP BY ALL
)
SELECT table_name, txn_date, who AS payee, amount, CAST(sum(n) AS BIGINT) AS rows, count(*) AS files,
       CAST(sum(n) - max(n) AS BIGINT) AS excess_rows, CAST((sum(n) - max(n)) * amount AS DECIMAL(22, 2)) AS excess_amount
FROM counted GROUP BY table_name, txn_date, who, amount HAVING count(*) > 1
