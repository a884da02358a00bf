SELECT ride_id, started_at, ended_at, duration_seconds, duration_minutes FROM fct_trips
