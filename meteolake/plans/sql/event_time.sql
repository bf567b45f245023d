SELECT file_name, dt, to_timestamp(dt) AS event_ts, d AS event_date,
  CAST((((dt % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour,
  CAST(year(d) AS INTEGER) AS event_year, CAST(month(d) AS INTEGER) AS event_month,
  CAST(day(d) AS INTEGER) AS event_day
FROM (SELECT file_name, dt, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS d FROM history_records)
