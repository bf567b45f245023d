SELECT s.city, b.src_system, to_timestamp(b.dt) AS event_ts, b.landed_us, b.tiebreak, CAST(struct_extract(b.main, 'temp') AS DOUBLE) AS temp,
  CAST(struct_extract(b.main, 'humidity') AS INTEGER) AS humidity, CAST(struct_extract(b.main, 'pressure') AS INTEGER) AS pressure,
  CAST(struct_extract(b.wind, 'speed') AS DOUBLE) AS wind_speed
FROM bronze_rows b JOIN station_lookup s ON s.src = b.src_system AND s.prefix = b.prefix
WHERE s.city IS NOT NULL AND b.dt IS NOT NULL
