SELECT
    ride_id,
    started_at,
    CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180
        AND abs(end_lat) <= 90 AND abs(end_lng) <= 180
    THEN 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(end_lat - start_lat) / 2) ^ 2
        + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(radians(end_lng - start_lng) / 2) ^ 2
    ))) END AS distance_m,
    IF(duration_seconds BETWEEN 1 AND 86400, 3.6 * distance_m / duration_seconds, NULL) AS speed_kmh,
    speed_kmh > 50 AS is_implausible_speed
FROM stg_trips
