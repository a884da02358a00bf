SELECT DISTINCT * FROM landed_trips
