WITH moves AS (
    SELECT
        unnest([start_station_key, end_station_key]) AS station_key,
        unnest([started_at, ended_at]) AS instant,
        unnest([-1, 1]) AS change
    FROM fct_trips
    WHERE is_valid_duration
), balances AS (
    SELECT
        *,
        instant::DATE AS event_date,
        sum(change) OVER (PARTITION BY station_key, event_date ORDER BY instant) AS balance
    FROM moves
    WHERE station_key != 'UNKNOWN'
)
SELECT
    station_key,
    event_date,
    count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed,
    greatest(max(balance), 0)::BIGINT AS docks_needed
FROM balances
GROUP BY ALL
