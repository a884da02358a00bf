"""DuckDB reference queries for the jobs' expected output, based on full model rebuilds."""

from tripmart.sql_twins import get_sql, get_sql_with_source

REFRESHED_FACT_SQL = get_sql_with_source("fct_trips", "latest_files")

REFRESHED_DAILY_STATION_SQL = get_sql_with_source("agg_daily_station", "latest_files")

UPSERTED_FACT_SQL = f"""
WITH stored AS ({get_sql("fct_trips")}), batch AS ({get_sql_with_source("fct_trips", "reissued_trips")})
SELECT * FROM stored ANTI JOIN batch ON stored.ride_id IS NOT DISTINCT FROM batch.ride_id
UNION ALL
SELECT * FROM batch
"""

STATION_CHANGES_SQL = f"""
WITH stored AS ({get_sql("dim_station")}), fresh AS ({get_sql_with_source("dim_station", "latest_files")})
SELECT *, 'inserted' AS change FROM fresh ANTI JOIN stored USING (station_id, station_group)
UNION ALL
SELECT *, 'deleted' FROM stored ANTI JOIN fresh USING (station_id, station_group)
UNION ALL
SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated'
FROM (FROM fresh EXCEPT FROM stored) SEMI JOIN stored USING (station_id, station_group)
"""
