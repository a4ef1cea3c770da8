WITH months AS (
    SELECT trim(payee, ' ') AS payee, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS n, min(amount) AS amount
    FROM raw_expense WHERE payee IS NOT NULL GROUP BY 1, 2
), marked AS (
    SELECT *, lag(month) OVER (PARTITION BY payee ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
    FROM months WHERE n = 1
), runs AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY payee ORDER BY month) AS run FROM marked
)
SELECT payee, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INT) AS months,
       min(amount) AS least, max(amount) AS greatest, CAST(sum(amount) AS DECIMAL(22, 2)) AS total
FROM runs GROUP BY payee, run HAVING count(*) >= 3
