WITH RECURSIVE pairs AS (
    SELECT DISTINCT
        unnest([start_station_key, end_station_key]) AS station_id,
        unnest([end_station_key, start_station_key]) AS other
    FROM fct_trips
), reach (station_id, reached) AS (
    SELECT station_id, station_id FROM pairs WHERE station_id != 'UNKNOWN'
    UNION
    SELECT reach.station_id, other
    FROM reach
    JOIN pairs ON pairs.station_id = reached AND other != 'UNKNOWN'
)
SELECT station_id, min(reached) AS component_id, count(*) AS component_size
FROM reach
GROUP BY station_id
