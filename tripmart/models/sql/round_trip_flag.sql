SELECT ride_id, started_at, is_round_trip FROM fct_trips
