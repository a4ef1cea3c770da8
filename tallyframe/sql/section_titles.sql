WITH w AS (
  SELECT *, replace(replace(lower(regexp_replace(coalesce(text, ''), '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'ĸ', 'к'), 'ё', 'е') AS norm,
         CAST(round_even(top, 0) AS BIGINT) AS line_top
  FROM statement_words
), l AS (
  SELECT source_file, page, line_top, arg_min(top, word_seq) AS title_top,
         bool_or(norm = 'дата') AND bool_or(norm = 'сумма') AS is_header,
         bool_or(norm = 'расход') AS e, bool_or(norm = 'доход') AS i,
         bool_or(norm IN ('перевод', 'переводы')) OR (bool_or(norm = 'продажа') AND bool_or(norm = 'актива')) AS s
  FROM w GROUP BY source_file, page, line_top
)
SELECT source_file, page, line_top, title_top,
       CASE WHEN e THEN 'expense' WHEN i THEN 'income' ELSE 'skip' END AS kind
FROM l WHERE NOT is_header AND (e OR i OR s)
