SELECT min(trip_date) AS first_date, max(trip_date) AS last_date FROM fct_trips
