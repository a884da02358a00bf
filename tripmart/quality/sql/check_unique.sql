SELECT ride_id, count(ride_id) AS n_records FROM landed_trips GROUP BY ride_id HAVING n_records > 1
