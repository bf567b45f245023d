SELECT src_system, dt, rain_1h, snow_1h, rain_1h + snow_1h AS precip_1h FROM (
  SELECT 'manual' AS src_system, dt,
    coalesce(CAST(struct_extract(rain, '1h') AS DOUBLE), 0.0::DOUBLE) AS rain_1h,
    coalesce(CAST(struct_extract(snow, '1h') AS DOUBLE), 0.0::DOUBLE) AS snow_1h
  FROM history_records
  UNION ALL
  SELECT 'airbyte', dt,
    coalesce(CAST(struct_extract(rain, '_1h') AS DOUBLE), 0.0::DOUBLE),
    coalesce(CAST(struct_extract(snow, '_1h') AS DOUBLE), 0.0::DOUBLE)
  FROM api_snapshots
)
