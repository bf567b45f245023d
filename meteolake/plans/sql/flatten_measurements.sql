SELECT _airbyte_raw_id,
  CAST(struct_extract(main, 'temp') AS DOUBLE) AS temp,
  CAST(struct_extract(main, 'feels_like') AS DOUBLE) AS feels_like,
  CAST(struct_extract(main, 'humidity') AS INTEGER) AS humidity,
  CAST(struct_extract(main, 'pressure') AS INTEGER) AS pressure,
  CAST(struct_extract(wind, 'speed') AS DOUBLE) AS wind_speed,
  CAST(struct_extract(wind, 'deg') AS INTEGER) AS wind_deg,
  CAST(struct_extract(clouds, 'all') AS INTEGER) AS clouds_pct,
  CAST(uv_index AS DOUBLE) AS uv_index
FROM api_snapshots
