SELECT 'stg_trips' AS table_name, 'view' AS kind, count(*) AS row_count FROM stg_trips
UNION ALL SELECT 'int_station_observations', 'view', count(*) FROM int_station_observations
UNION ALL SELECT 'dim_station', 'table', count(*) FROM dim_station
UNION ALL SELECT 'fct_trips', 'table', count(*) FROM fct_trips
UNION ALL SELECT 'dim_date', 'table', count(*) FROM dim_date
UNION ALL SELECT 'agg_daily_station', 'table', count(*) FROM agg_daily_station
