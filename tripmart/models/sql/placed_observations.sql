SELECT * FROM int_station_observations WHERE lat IS NOT NULL AND lng IS NOT NULL
