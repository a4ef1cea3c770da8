SELECT CAST(year(txn_date) AS INT) AS txn_year, CAST(month(txn_date) AS INT) AS txn_month,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM raw_expense GROUP BY 1, 2 ORDER BY 1, 2
