SELECT site_id, obs_date, element_code, max(reading) AS highest
FROM weather_readings
WHERE reading != -9999 AND (quality_flag IS NULL OR regexp_full_match(quality_flag, ' *'))
GROUP BY ALL
