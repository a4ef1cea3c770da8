SELECT key, size, last_modified FROM statement_objects ORDER BY last_modified DESC, key LIMIT 1
