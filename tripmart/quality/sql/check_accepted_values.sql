WITH cells (table_name, column_name, bad_value, accepted) AS (
    SELECT 'stg_trips', 'rider_type', rider_type, ['member', 'casual'] FROM stg_trips
    UNION ALL
    SELECT 'stg_trips', 'bike_type', bike_type, ['electric_bike', 'classic_bike'] FROM stg_trips
    UNION ALL
    SELECT 'fct_trips', 'rider_type', rider_type, ['member', 'casual'] FROM fct_trips
    UNION ALL
    SELECT 'fct_trips', 'bike_type', bike_type, ['electric_bike', 'classic_bike'] FROM fct_trips
    UNION ALL
    SELECT 'dim_station', 'station_group', station_group, ['nyc', 'jersey_city', 'system', 'unknown']
    FROM dim_station
    UNION ALL
    SELECT 'dim_date', 'iso_day_of_week', iso_day_of_week::TEXT, range(1, 8)::TEXT[] FROM dim_date
)
SELECT table_name, column_name, bad_value, count(*) AS n_records
FROM cells
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
