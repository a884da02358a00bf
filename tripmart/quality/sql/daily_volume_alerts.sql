SELECT
    date_day,
    trips,
    IF(count(*) OVER four_weeks = 28, median(trips) OVER four_weeks, NULL) AS baseline,
    CASE WHEN trips < baseline / 2 THEN 'low' WHEN trips > baseline * 2 THEN 'high' ELSE 'none' END
        AS alert
FROM daily_ridership
WINDOW four_weeks AS (ORDER BY date_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
