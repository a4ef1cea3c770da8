WITH w AS (
  SELECT *, replace(replace(lower(regexp_replace(coalesce(text, ''), '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'ĸ', 'к'), 'ё', 'е') AS norm,
         CAST(round_even(top, 0) AS BIGINT) AS line_top
  FROM statement_words
)
SELECT source_file, page, line_top, arg_min(top, (x0, word_seq)) AS header_top
FROM w GROUP BY source_file, page, line_top
HAVING bool_or(norm = 'дата') AND bool_or(norm = 'сумма')
