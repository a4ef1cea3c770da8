SELECT txn_date, category, envelope, amount FROM raw_expense WHERE NOT (amount > 0)
