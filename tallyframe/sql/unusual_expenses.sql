WITH named AS (
    SELECT txn_date, category, envelope, amount, trim(payee, ' ') AS payee FROM raw_expense WHERE payee IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payee ORDER BY amount) AS place, count(*) OVER (PARTITION BY payee) AS payee_rows FROM named
), usual AS (
    SELECT payee, payee_rows, CAST(sum(amount) * (CASE WHEN count(*) = 1 THEN 2 ELSE 1 END) * 0.5 AS DECIMAL(13, 3)) AS usual
    FROM ranked WHERE place IN ((payee_rows + 1) // 2, (payee_rows + 2) // 2) GROUP BY payee, payee_rows HAVING payee_rows >= 10
)
SELECT txn_date, category, envelope, amount, payee, usual, payee_rows FROM named JOIN usual USING (payee) WHERE amount > 10 * usual
