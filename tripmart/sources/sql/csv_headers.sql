SELECT
    file_path,
    raw_line,
    IF(raw_line = '', [], fields) AS names,
    [
        'ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
        'start_station_id', 'end_station_name', 'end_station_id', 'start_lat', 'start_lng',
        'end_lat', 'end_lng', 'member_casual'
    ] AS declared,
    coalesce(
        list_sort([name FOR name IN names IF list_contains(declared, name)]) = list_sort(declared),
        false
    ) AS is_readable
FROM csv_lines
WHERE line_number = 1
