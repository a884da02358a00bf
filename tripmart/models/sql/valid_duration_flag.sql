SELECT ride_id, started_at, duration_seconds, is_valid_duration FROM fct_trips
