SELECT * FROM raw_trips WHERE strftime(started_at, '%Y%m') = file_month
