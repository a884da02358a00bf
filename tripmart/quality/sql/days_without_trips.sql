SELECT date_day FROM date_spine EXCEPT SELECT trip_date FROM trip_dates
