SELECT
    daily_ridership.*,
    median(highest) FILTER (element_code = 'TMAX') / 10 AS tmax_c,
    median(highest) FILTER (element_code = 'TMIN') / 10 AS tmin_c,
    median(highest) FILTER (element_code = 'PRCP') / 10 AS prcp_mm,
    median(highest) FILTER (element_code = 'SNOW') AS snow_mm
FROM daily_ridership
LEFT JOIN site_weather ON obs_date = date_day
GROUP BY ALL
