SELECT * EXCLUDE (file_month), file_month AS partition_month
FROM reissued_trips
WHERE strftime(started_at, '%Y%m') = file_month
