WITH lines AS (
    SELECT query_id, result_types, unnest(result_cells) AS line,
        generate_subscripts(result_cells, 1)::INT AS row_no
    FROM query_log
), cells AS (
    SELECT *, unnest(line) AS cell, generate_subscripts(line, 1)::INT AS col_no FROM lines
)
SELECT query_id, row_no, col_no, lower(result_types[col_no]) AS declared_type,
    CASE WHEN declared_type = 'boolean' THEN lower(cell) = 'true' END AS bool_value,
    CASE WHEN declared_type IN ('tinyint', 'smallint', 'integer', 'int', 'bigint')
        AND regexp_full_match(cell, '\s*[+-]?\d+\s*') THEN try_cast(cell AS BIGINT)
    END AS int_value,
    CASE WHEN declared_type IN ('real', 'double', 'float', 'decimal')
        AND regexp_full_match(cell, '\s*[+-]?([\d.]+([eE][+-]?\d+)?|NaN|Infinity)\s*')
        THEN try_cast(cell AS DOUBLE)
    END AS float_value,
    CASE WHEN bool_value IS NULL AND int_value IS NULL AND float_value IS NULL THEN cell
    END AS text_value
FROM cells
