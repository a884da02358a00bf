SELECT *, fact_rows - source_rows AS difference
FROM (
    SELECT
        (SELECT count(*) FROM refreshed_trips) AS source_rows,
        (SELECT count(*) FROM fct_trips) AS fact_rows
)
WHERE difference != 0
