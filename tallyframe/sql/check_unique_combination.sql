SELECT source_file, kind, date, category, envelope, amount, count(*) AS occurrences
FROM parsed_rows GROUP BY ALL HAVING count(*) > 1
