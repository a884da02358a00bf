SELECT * FROM station_profile JOIN station_group USING (station_id)
UNION ALL
VALUES ('UNKNOWN', 'Unknown', NULL, NULL, 0, 'unknown')
