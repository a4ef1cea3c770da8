-- dd.mm.yyyy in ASCII digits; impossible dates give NULL.
SELECT source_file, page, word_seq,
       coalesce(regexp_full_match(text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}'), false) AS is_date,
       CASE WHEN regexp_full_match(text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND substr(text, 7, 4) <> '0000'
            THEN CAST(try_strptime(text, '%d.%m.%Y') AS DATE) END AS txn_date
FROM statement_words
