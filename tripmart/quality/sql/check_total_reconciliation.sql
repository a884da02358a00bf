SELECT *, agg_trips_started - fact_rows AS difference
FROM (
    SELECT
        (SELECT coalesce(sum(trips_started), 0)::BIGINT FROM agg_daily_station) AS agg_trips_started,
        (SELECT count(*) FROM refreshed_trips) AS fact_rows
)
WHERE difference != 0
