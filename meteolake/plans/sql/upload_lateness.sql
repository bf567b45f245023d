SELECT r.manual_prefix, r.city, CAST(year(r.ingest_date) AS INTEGER) AS upload_year,
  CAST(month(r.ingest_date) AS INTEGER) AS upload_month,
  CAST(count(DISTINCT r.file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS records,
  min(r.late) AS min_lateness_days, avg(r.late) AS avg_lateness_days, max(r.late) AS max_lateness_days,
  CAST(count(*) FILTER (WHERE r.ingest_date > f.first_ingest) AS BIGINT) AS reuploaded_records
FROM (
  SELECT h.manual_prefix, s.city, h.ingest_date, h.file_name, h.dt,
    CAST(h.ingest_date - CAST(DATE '1970-01-01' + CAST(floor(h.dt / 86400) AS INTEGER) AS DATE) AS INTEGER) AS late
  FROM history_records h LEFT JOIN station_lookup s ON s.src = 'manual' AND s.prefix = h.manual_prefix
  WHERE h.dt IS NOT NULL
) r JOIN (SELECT manual_prefix, dt, min(ingest_date) AS first_ingest FROM history_records WHERE dt IS NOT NULL
          GROUP BY manual_prefix, dt) f ON f.manual_prefix = r.manual_prefix AND f.dt = r.dt
GROUP BY r.manual_prefix, r.city, year(r.ingest_date), month(r.ingest_date)
