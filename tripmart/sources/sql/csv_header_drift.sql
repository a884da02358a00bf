WITH placed AS (
    SELECT
        *,
        [list_position(names, name) FOR name IN declared IF list_contains(names, name)] AS places,
        [name FOR name IN declared IF NOT list_contains(names, name)] AS missing,
        list_distinct([name FOR name IN names IF NOT list_contains(declared, name)]) AS extra
    FROM csv_headers
)
SELECT
    file_path,
    len(names) AS column_count,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
    places != list_sort(places) AS is_reordered,
    is_readable
FROM placed
