WITH rates AS (
    SELECT
        partition_month,
        flag,
        count(*) AS trips,
        count(*) FILTER (is_set) AS flagged,
        flagged / trips AS rate
    FROM (SELECT partition_month, COLUMNS('^is_') FROM stg_trips)
    UNPIVOT INCLUDE NULLS (is_set FOR flag IN (COLUMNS('^is_')))
    GROUP BY partition_month, flag
)
SELECT rates.*, earlier.rate AS previous_rate
FROM rates
LEFT JOIN rates AS earlier
    ON earlier.flag = rates.flag
    AND strptime(earlier.partition_month, '%Y%m') + INTERVAL 1 MONTH
        = strptime(rates.partition_month, '%Y%m')
