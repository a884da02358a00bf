SELECT
    date_day,
    count(trip_date) AS trips,
    count(*) FILTER (rider_type = 'member') AS member_trips,
    count(*) FILTER (rider_type = 'casual') AS casual_trips
FROM date_spine
LEFT JOIN fct_trips ON trip_date = date_day
GROUP BY date_day
