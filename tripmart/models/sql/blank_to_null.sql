SELECT * REPLACE (
    nullif(regexp_replace(start_station_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS start_station_name,
    nullif(regexp_replace(start_station_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS start_station_id,
    nullif(regexp_replace(end_station_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS end_station_name,
    nullif(regexp_replace(end_station_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS end_station_id
)
FROM conform_columns
