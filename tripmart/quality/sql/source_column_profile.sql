WITH texts AS (
    SELECT COLUMNS(*)::TEXT
    FROM (
        SELECT * REPLACE (
            IF(start_lat = 0, 0, start_lat) AS start_lat,
            IF(start_lng = 0, 0, start_lng) AS start_lng,
            IF(end_lat = 0, 0, end_lat) AS end_lat,
            IF(end_lng = 0, 0, end_lng) AS end_lng
        )
        FROM raw_trips
    )
), cells AS (
    SELECT
        *,
        NOT regexp_matches(column_name, '_(at|lat|lng)$') AS is_text,
        regexp_full_match(cell, '\p{Zs}*') AS is_blank,
        regexp_matches(cell, '^\p{Zs}|\p{Zs}$') AS has_padding
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
)
SELECT
    file_month,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    IF(is_text, count(*) FILTER (is_blank), NULL) AS blank_count,
    IF(is_text, count(*) FILTER (has_padding AND NOT is_blank), NULL) AS padded_count
FROM cells
GROUP BY file_month, column_name, is_text
