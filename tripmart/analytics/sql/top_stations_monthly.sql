WITH ranks AS (
    SELECT
        date_trunc('month', trip_date) AS first_day,
        station_key,
        sum(trips_started + trips_ended)::BIGINT AS activity,
        row_number() OVER (PARTITION BY first_day ORDER BY activity DESC, station_key) AS station_rank
    FROM net_flow
    WHERE station_key != 'UNKNOWN'
    GROUP BY first_day, station_key
)
SELECT
    strftime(ranks.first_day, '%Y-%m') AS year_month,
    ranks.station_rank,
    ranks.station_key,
    station_name,
    ranks.activity,
    earlier.station_rank AS previous_rank,
    coalesce(earlier.activity, 0) AS previous_activity
FROM ranks
LEFT JOIN ranks AS earlier
    ON earlier.station_key = ranks.station_key
    AND earlier.first_day + INTERVAL 1 MONTH = ranks.first_day
LEFT JOIN dim_station ON station_id = ranks.station_key
WHERE ranks.station_rank <= 10
