SELECT ride_id, file_month, started_at, strftime(started_at, '%Y%m') AS home_month
FROM raw_trips
ANTI JOIN landed_trips USING (ride_id)
WHERE home_month IS DISTINCT FROM file_month
