-- Every line of every file with its fields, which are null if a quote is out of place.
WITH files AS (
    SELECT file_path, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM trip_csv_files
), numbered AS (
    SELECT
        file_path,
        generate_subscripts(lines, 1)::BIGINT AS line_number,
        regexp_replace(unnest(lines), '\r$', '') AS raw_line
    FROM files
)
SELECT
    *,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM numbered
