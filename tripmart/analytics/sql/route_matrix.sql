WITH routes AS (
    SELECT
        start_station_key,
        end_station_key,
        count(*) AS trips,
        avg(duration_seconds) FILTER (is_valid_duration) AS avg_duration_seconds,
        trips / sum(trips) OVER (PARTITION BY start_station_key) AS share_of_origin,
        row_number() OVER (PARTITION BY start_station_key ORDER BY trips DESC, end_station_key)
            AS destination_rank
    FROM fct_trips
    GROUP BY start_station_key, end_station_key
)
SELECT routes.*, coalesce(back.trips, 0) AS reverse_trips
FROM routes
LEFT JOIN routes AS back
    ON back.start_station_key = routes.end_station_key
    AND back.end_station_key = routes.start_station_key
