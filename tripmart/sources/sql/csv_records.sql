-- The records under a readable header: their texts in declared order, and why they are rejected.
WITH ordered AS (
    SELECT
        file_path,
        line_number,
        line.raw_line,
        len(fields) IS DISTINCT FROM len(names) AS has_bad_fields,
        [nullif(fields[list_position(names, name)], '') FOR name IN declared] AS texts
    FROM csv_lines AS line
    JOIN csv_headers USING (file_path)
    WHERE is_readable AND line_number > 1 AND line.raw_line != ''
)
SELECT
    *,
    CASE
        WHEN has_bad_fields THEN 'bad_fields'
        WHEN list_bool_or([
            NOT regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                OR text LIKE '0000%'
                OR try_cast(text AS TIMESTAMP) IS NULL
            FOR text IN texts[3:4] IF text IS NOT NULL
        ]) THEN 'bad_timestamp'
        WHEN list_bool_or([
            NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR text IN texts[9:12]
        ]) THEN 'bad_number'
    END AS reason
FROM ordered
