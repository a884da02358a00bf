SELECT DISTINCT
    station_id,
    CASE regexp_extract(station_id, '^(SYS|JC)')
        WHEN 'SYS' THEN 'system' WHEN 'JC' THEN 'jersey_city' ELSE 'nyc'
    END AS station_group
FROM int_station_observations
