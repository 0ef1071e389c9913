-- Masked text in lower case with single spaces, less one final semicolon.
SELECT query_id, trim(regexp_replace(
    trim(regexp_replace(lower(masked_sql), '[\s\pZ\v\x85]+', ' ', 'g')), ';$', ''
)) AS code
FROM sanitize_sql_text
