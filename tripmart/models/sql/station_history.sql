WITH sightings AS (
    SELECT
        *,
        date_trunc('month', started_at)::DATE AS valid_from,
        count(station_name) OVER (PARTITION BY station_id, valid_from, station_name) AS name_count
    FROM stack_endpoints
    WHERE station_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), months AS (
    SELECT
        station_id,
        valid_from,
        first(station_name ORDER BY name_count DESC, station_name) AS station_name,
        median(lat) AS latitude,
        median(lng) AS longitude
    FROM sightings
    GROUP BY station_id, valid_from
), compared AS (
    SELECT
        *,
        row_number() OVER by_month AS nth,
        lag(station_name) OVER by_month AS last_name,
        lag(latitude) OVER by_month AS lat,
        lag(longitude) OVER by_month AS lng
    FROM months
    WINDOW by_month AS (PARTITION BY station_id ORDER BY valid_from)
)
SELECT
    station_id,
    row_number() OVER by_month AS version,
    station_name,
    latitude,
    longitude,
    valid_from,
    lead(valid_from) OVER by_month AS valid_to
FROM compared
WHERE nth = 1 OR station_name IS DISTINCT FROM last_name OR 50 < 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(latitude - lat) / 2) ^ 2
    + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2
)))
WINDOW by_month AS (PARTITION BY station_id ORDER BY valid_from)
