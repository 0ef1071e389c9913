WITH repeated AS (
    SELECT source, id, count(*) AS copies, list(DISTINCT content) AS contents
    FROM source_rows
    WHERE id IS NOT NULL
    GROUP BY source, id
    HAVING count(*) > 1
)
SELECT source, id, copies, len(contents) AS versions,
    coalesce(array_to_string([
        name FOR name IN json_keys(contents[1])
        IF list_unique([json_extract(content, name)::VARCHAR FOR content IN contents]) > 1
    ], ','), '') AS differing_columns
FROM repeated
