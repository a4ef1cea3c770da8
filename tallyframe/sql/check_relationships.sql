SELECT source_file, count(*) AS rows FROM statement_words
WHERE source_file IS NOT NULL AND source_file NOT IN (SELECT key FROM statement_objects WHERE key IS NOT NULL)
GROUP BY 1
