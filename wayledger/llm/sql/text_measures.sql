WITH windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead
            || ' ' || lead(word, 3) OVER ahead || ' ' || lead(word, 4) OVER ahead AS five
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM document_words
    )
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY five IS NOT NULL
), repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS word
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM document_words LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM measured
