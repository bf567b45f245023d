SELECT city, event_ts, ingest_date, file_name, temp FROM (
  SELECT s.city, to_timestamp(h.dt) AS event_ts, h.ingest_date, h.file_name,
    CAST(struct_extract(h.main, 'temp') AS DOUBLE) AS temp,
    row_number() OVER (PARTITION BY s.city, h.dt ORDER BY h.ingest_date DESC, h.file_name DESC,
                       CAST(struct_extract(h.main, 'temp') AS DOUBLE) DESC NULLS LAST) AS rn
  FROM history_records h JOIN station_lookup s ON s.src = 'manual' AND s.prefix = h.manual_prefix
  WHERE h.dt IS NOT NULL
) WHERE rn = 1
