SELECT * FROM landed_trips WHERE partition_month NOT IN (SELECT file_month FROM reissued_trips)
UNION ALL
SELECT * FROM landed_reissues
