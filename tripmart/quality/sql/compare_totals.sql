SELECT
    sum(rows_landed)::BIGINT AS landed_rows,
    sum(rows_read)::BIGINT AS published_rows,
    landed_rows - published_rows AS difference
FROM ingest_audit
HAVING difference != 0
