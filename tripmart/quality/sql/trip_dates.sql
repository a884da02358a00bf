SELECT DISTINCT trip_date FROM fct_trips
