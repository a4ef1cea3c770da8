-- Matching form: stripped of Unicode whitespace, lower-cased, kra and yo repaired.
SELECT source_file, page, word_seq,
       replace(replace(lower(regexp_replace(coalesce(text, ''), '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'ĸ', 'к'), 'ё', 'е') AS token
FROM statement_words
