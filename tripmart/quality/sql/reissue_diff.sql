WITH superseded AS (
    SELECT * FROM landed_trips WHERE partition_month IN (SELECT file_month FROM reissued_trips)
), differing AS (
    (SELECT * FROM superseded EXCEPT ALL SELECT * FROM landed_reissues)
    UNION ALL
    (SELECT * FROM landed_reissues EXCEPT ALL SELECT * FROM superseded)
), sides AS (
    SELECT partition_month, ride_id, 'old' AS side FROM superseded
    UNION ALL SELECT partition_month, ride_id, 'new' FROM landed_reissues
    UNION ALL SELECT partition_month, ride_id, 'differing' FROM differing
), counted AS (
    SELECT
        partition_month AS file_month,
        ride_id,
        count(*) FILTER (side = 'old') AS old_rows,
        count(*) FILTER (side = 'new') AS new_rows
    FROM sides
    GROUP BY ALL
    HAVING bool_or(side = 'differing')
)
SELECT
    file_month,
    ride_id,
    CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change,
    old_rows,
    new_rows
FROM counted
