SELECT * FROM raw_trips WHERE file_month NOT IN (SELECT file_month FROM reissued_trips)
UNION ALL
SELECT * FROM reissued_trips
