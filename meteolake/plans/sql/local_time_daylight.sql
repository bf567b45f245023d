SELECT file_name, dt, timezone_off, to_timestamp(dt + timezone_off) AS local_ts, local_hour,
  CASE WHEN local_hour IS NULL THEN NULL WHEN local_hour BETWEEN 7 AND 19 THEN 1 ELSE 0 END AS is_daylight
FROM (
  SELECT file_name, dt, coalesce(CAST(timezone AS INTEGER), 0) AS timezone_off,
    CAST((((dt + coalesce(CAST(timezone AS INTEGER), 0)) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS local_hour
  FROM history_records
)
