SELECT * FROM normalized_bronze
WHERE event_ts IS NOT NULL AND city IS NOT NULL AND event_year IS NOT NULL AND event_month IS NOT NULL AND event_day IS NOT NULL
