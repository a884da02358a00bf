SELECT ride_id, started_at, COLUMNS('^is_') FROM stg_trips
