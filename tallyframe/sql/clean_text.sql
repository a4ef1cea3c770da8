-- Display form: kra and no-break space repaired, whitespace collapsed and trimmed,
-- no space before a comma or after a hyphen.
WITH t AS (
  SELECT source_file, page, word_seq,
         regexp_replace(replace(replace(coalesce(text, ''), 'ĸ', 'к'), chr(160), ' '), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS s
  FROM statement_words
)
SELECT source_file, page, word_seq,
       replace(replace(regexp_replace(s, '^ | $', '', 'g'), ' ,', ','), '- ', '-') AS cleaned
FROM t
