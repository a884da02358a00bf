WITH landed AS (
    SELECT *, count(*) OVER (PARTITION BY partition_month, ride_id) AS copies FROM stg_trips
)
SELECT
    file_month,
    rows_read,
    rows_landed,
    count(*) FILTER (is_missing_start_station) AS missing_start_station,
    count(*) FILTER (is_missing_end_station) AS missing_end_station,
    count(*) FILTER (is_implausible_duration) AS implausible_duration,
    count(*) FILTER (is_nonpositive_duration) AS nonpositive_duration,
    count(DISTINCT ride_id) FILTER (copies > 1) AS repeated_ride_ids
FROM ingest_audit
LEFT JOIN landed ON partition_month = file_month
GROUP BY ALL
