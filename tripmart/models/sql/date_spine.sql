SELECT first_date + unnest(range(last_date - first_date + 1))::INT AS date_day FROM date_bounds
