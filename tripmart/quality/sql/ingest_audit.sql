WITH bounded AS (
    SELECT *, strptime(file_month, '%Y%m') AS opens, opens + INTERVAL 1 MONTH AS closes
    FROM raw_trips
)
SELECT
    file_month,
    count(*) AS rows_read,
    count(*) FILTER (started_at >= opens AND started_at < closes) AS rows_landed,
    rows_read - rows_landed AS rows_outside_month,
    count(*) FILTER (started_at < opens) AS rows_before,
    count(*) FILTER (started_at >= closes) AS rows_after,
    count(*) FILTER (started_at IS NULL) AS rows_null_start
FROM bounded
GROUP BY file_month
