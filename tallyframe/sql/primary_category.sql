SELECT 'expense' AS table_name, txn_date, category, envelope, amount, split_part(category, ', ', 1) AS primary_category
FROM raw_expense
UNION ALL
SELECT 'income', txn_date, category, envelope, amount, split_part(category, ', ', 1) FROM raw_income
