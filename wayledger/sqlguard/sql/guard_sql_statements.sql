-- The list holds the denied verbs, in the order in which they are reported.
WITH findings AS (
    SELECT query_id, sql_text, code,
        regexp_extract_all(code, '[\pL\pN_]+(?: ?\()?') AS words,
        [verb FOR verb IN [
            'insert', 'update', 'delete', 'drop', 'create', 'alter', 'merge', 'truncate', 'grant',
            'revoke', 'unload', 'msck', 'replace', 'call', 'commit', 'rollback', 'set', 'reset',
            'prepare', 'execute', 'deallocate', 'show', 'describe', 'analyze', 'vacuum', 'optimize'
        ] IF list_contains(words, verb)][1] AS denied
    FROM query_log
    JOIN statement_code USING (query_id)
), named AS (
    SELECT query_id, arg_min(table_name, ref_no) FILTER (WHERE kind = 'foreign') AS stranger
    FROM sql_table_references
    GROUP BY query_id
)
SELECT findings.query_id,
    CASE
        WHEN regexp_full_match(coalesce(sql_text, ''), '[\s\pZ\v\x85]*') THEN 'empty'
        WHEN contains(code, ';') THEN 'stacked'
        WHEN regexp_extract(code, '^[\pL\pN_]*') NOT IN ('select', 'with') THEN 'not_read'
        WHEN denied IS NOT NULL THEN 'denied_verb'
        WHEN stranger IS NOT NULL THEN 'foreign_table'
        WHEN named.query_id IS NULL THEN 'no_table'
        ELSE 'accepted'
    END AS verdict,
    CASE verdict WHEN 'denied_verb' THEN denied WHEN 'foreign_table' THEN stranger END AS detail
FROM findings
LEFT JOIN named ON named.query_id = findings.query_id
