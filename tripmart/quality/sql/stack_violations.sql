SELECT ride_id, n_records, 'repeated in the first files' AS reason FROM check_unique
UNION ALL
SELECT ride_id, count(ride_id) AS n_records, 'repeated in the reissues'
FROM landed_reissues
GROUP BY ride_id
HAVING n_records > 1
