SELECT
    trip_date,
    lead(trip_date) OVER (ORDER BY trip_date) AS next_date,
    count(*) - 1 AS extra_copies
FROM fct_trips
GROUP BY trip_date
QUALIFY next_date - trip_date > 1 OR extra_copies > 0
