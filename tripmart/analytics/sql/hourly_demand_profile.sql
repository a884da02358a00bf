WITH hours AS (
    SELECT start_station_key AS station_key, is_weekend, start_hour, count(*) AS departures
    FROM fct_trips
    GROUP BY ALL
), kinds AS (
    SELECT is_weekend, count(*) AS days FROM dim_date GROUP BY ALL
)
SELECT
    hours.*,
    departures / days AS departures_per_day,
    departures / sum(departures) OVER (PARTITION BY station_key, is_weekend) AS share_of_day
FROM hours
JOIN kinds USING (is_weekend)
