SELECT coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds FROM fct_trips
