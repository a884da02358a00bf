SELECT ride_id, started_at, trip_date, start_hour, day_name, is_weekend FROM fct_trips
