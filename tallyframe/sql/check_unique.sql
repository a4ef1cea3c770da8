SELECT description AS value, count(*) AS occurrences FROM raw_expense WHERE description IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
