-- Tests that cannot fail on freshly built models have no offences listed.
WITH tests (table_name, check_names) AS (VALUES
    ('landing', ['unique:ride_id', 'not_null:ride_id']),
    ('stg_trips', [
        'unique:ride_id', 'not_null:ride_id', 'not_null:started_at', 'not_null:ended_at',
        'not_null:duration_seconds', 'not_null:rider_type', 'not_null:bike_type',
        'not_null:partition_month', 'not_null:is_missing_start_station',
        'not_null:is_missing_end_station', 'not_null:is_implausible_duration',
        'not_null:is_nonpositive_duration', 'accepted_values:rider_type', 'accepted_values:bike_type'
    ]),
    ('int_station_observations', ['not_null:station_id']),
    ('dim_station', [
        'unique:station_id', 'not_null:station_id', 'not_null:latitude', 'not_null:longitude',
        'accepted_values:station_group'
    ]),
    ('fct_trips', [
        'unique:ride_id', 'not_null:ride_id', 'not_null:start_station_key',
        'not_null:end_station_key', 'not_null:duration_seconds', 'accepted_values:rider_type',
        'accepted_values:bike_type', 'relationships:start_station_key',
        'relationships:end_station_key', 'row_reconciliation', 'flag_consistency'
    ]),
    ('dim_date', [
        'unique:date_day', 'not_null:date_day', 'accepted_values:iso_day_of_week', 'date_coverage'
    ]),
    ('agg_daily_station', ['unique_combination', 'total_reconciliation'])
), offences (table_name, check_name) AS (
    SELECT unnest(['landing', 'stg_trips', 'fct_trips']), 'unique:ride_id' FROM check_unique
    UNION ALL
    SELECT unnest(['landing', 'stg_trips', 'fct_trips']), 'not_null:' || column_name
    FROM check_not_null
    UNION ALL
    SELECT table_name, 'accepted_values:' || column_name FROM check_accepted_values
    UNION ALL
    SELECT 'fct_trips', 'relationships:' || column_name FROM check_relationships
    UNION ALL
    SELECT 'dim_station', 'unique:station_id' FROM dim_station GROUP BY station_id HAVING count(*) > 1
    UNION ALL
    SELECT 'agg_daily_station', 'unique_combination'
    FROM agg_daily_station GROUP BY station_key, trip_date HAVING count(*) > 1
    UNION ALL
    SELECT 'agg_daily_station', 'total_reconciliation'
    FROM agg_daily_station HAVING coalesce(sum(trips_started), 0) != (SELECT count(*) FROM fct_trips)
)
SELECT table_name, check_name, count(offences.check_name) AS failures, failures = 0 AS passed
FROM (SELECT table_name, unnest(check_names) AS check_name FROM tests)
LEFT JOIN offences USING (table_name, check_name)
GROUP BY table_name, check_name
