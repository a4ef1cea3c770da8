SELECT txn_date, CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM raw_expense GROUP BY txn_date ORDER BY 1, 2
