WITH e AS (SELECT CAST(year(txn_date) AS INT) AS y, CAST(month(txn_date) AS INT) AS m, sum(amount) AS a
           FROM raw_expense GROUP BY 1, 2),
     i AS (SELECT CAST(year(txn_date) AS INT) AS y, CAST(month(txn_date) AS INT) AS m, sum(amount) AS a
           FROM raw_income GROUP BY 1, 2)
SELECT coalesce(i.y, e.y) AS txn_year, coalesce(i.m, e.m) AS txn_month,
       CAST(coalesce(i.a, 0) AS DECIMAL(22,2)) AS income, CAST(coalesce(e.a, 0) AS DECIMAL(22,2)) AS expense,
       CAST(coalesce(i.a, 0) - coalesce(e.a, 0) AS DECIMAL(23,2)) AS net
FROM i FULL OUTER JOIN e ON i.y = e.y AND i.m = e.m
