SELECT * EXCLUDE (file_month), file_month AS partition_month FROM month_trim
