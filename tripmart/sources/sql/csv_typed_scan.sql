SELECT
    file_path,
    texts[1] AS ride_id,
    texts[2] AS rideable_type,
    try_cast(texts[3] AS TIMESTAMP) AS started_at,
    try_cast(texts[4] AS TIMESTAMP) AS ended_at,
    texts[5] AS start_station_name,
    texts[6] AS start_station_id,
    texts[7] AS end_station_name,
    texts[8] AS end_station_id,
    try_cast(texts[9] AS DOUBLE) AS start_lat,
    try_cast(texts[10] AS DOUBLE) AS start_lng,
    try_cast(texts[11] AS DOUBLE) AS end_lat,
    try_cast(texts[12] AS DOUBLE) AS end_lng,
    texts[13] AS member_casual
FROM csv_records
WHERE reason IS NULL
