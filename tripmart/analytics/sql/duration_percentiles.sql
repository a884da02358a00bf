SELECT
    strftime(started_at, '%Y-%m') AS year_month,
    rider_type,
    bike_type,
    count(*) AS trips,
    quantile_cont(duration_seconds, 0.5) AS p50_seconds,
    quantile_cont(duration_seconds, 0.9) AS p90_seconds,
    quantile_cont(duration_seconds, 0.99) AS p99_seconds
FROM fct_trips
WHERE is_valid_duration
GROUP BY ALL
