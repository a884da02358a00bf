SELECT
    date_day,
    year(date_day) AS year,
    month(date_day) AS month,
    day(date_day) AS day_of_month,
    isodow(date_day) AS iso_day_of_week,
    strftime(date_day, '%A') AS day_name,
    strftime(date_day, '%B') AS month_name,
    weekofyear(date_day) AS iso_week,
    day_name IN ('Saturday', 'Sunday') AS is_weekend,
    strftime(date_day, '%Y-%m') AS year_month
FROM date_spine
