SELECT query_id, blind_spot, verdict
FROM statement_code
JOIN guard_sql_statements USING (query_id)
JOIN (VALUES
    ('comma_join', '\bfrom [\pL\pN_.]+(( as)? [\pL\pN_]+)? ?,'),
    ('extract_from', '\bextract ?\( ?[\pL\pN_]+ from\b'),
    ('unseen_cte', '\bwith (recursive\b|[\pL\pN_]+ ?\()'),
    ('limit_offset', '\blimit \d+ offset \d+$')
) shapes(blind_spot, shape) ON regexp_matches(code, shape)
