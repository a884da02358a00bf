WITH rides AS (
    SELECT started_at, ended_at FROM fct_trips WHERE is_valid_duration
), hours AS (
    SELECT
        hour_start,
        count(*) FILTER (started_at >= hour_start) AS rides_started,
        count(*) AS rides_active
    FROM (
        SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
        FROM rides
    )
    GROUP BY hour_start
), changes (instant, change) AS (
    SELECT unnest([started_at, ended_at]), unnest([1, -1]) FROM rides
    UNION ALL
    SELECT hour_start, 0 FROM hours
), levels AS (
    SELECT date_trunc('hour', instant) AS hour_start, sum(change) OVER (ORDER BY instant) AS under_way
    FROM changes
)
SELECT hour_start, rides_started, rides_active, max(under_way)::BIGINT AS peak_rides
FROM hours
JOIN levels USING (hour_start)
GROUP BY ALL
