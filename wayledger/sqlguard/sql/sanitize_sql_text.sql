-- Cuts the text into quoted spans, comments and single characters, and handles each on its own.
WITH stripped AS (
    SELECT query_id, sql_text, regexp_replace(coalesce(array_to_string([
        token FOR token IN regexp_extract_all(
            sql_text, '(?s)''[^'']*''?|"[^"]*"?|--[^\n]*|/\*.*?(?:\*/|$)|.'
        ) IF token[:2] NOT IN ('--', '/*')
    ], ''), ''), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS text
    FROM query_log
)
SELECT query_id,
    if(sql_text IS NULL, NULL, text) AS stripped_sql,
    if(sql_text IS NULL, NULL, coalesce(array_to_string([
        if(token[1] IN ('''', '"'), repeat(' ', length(token)), token)
        FOR token IN regexp_extract_all(text, '(?s)''[^'']*''?|"[^"]*"?|.')
    ], ''), '')) AS masked_sql
FROM stripped
