SELECT file_path, line_number, reason, raw_line FROM csv_records WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, 1, 'bad_header', raw_line FROM csv_headers WHERE NOT is_readable
