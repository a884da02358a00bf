SELECT
    start_station_key,
    end_station_key,
    started_at,
    ended_at,
    count(*) AS n_records,
    count(DISTINCT ride_id) AS distinct_ride_ids
FROM fct_trips
GROUP BY ALL
HAVING n_records > 1
