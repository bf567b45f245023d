SELECT _airbyte_raw_id, is_daylight, uv AS solar_uv_proxy, cloud AS solar_cloud_proxy,
  coalesce(uv, cloud) AS solar_potential_raw
FROM (
  SELECT _airbyte_raw_id, is_daylight, uv,
    CASE WHEN uv IS NULL AND is_daylight = 1 THEN 1.0::DOUBLE - CAST(struct_extract(clouds, 'all') AS INTEGER) / 100.0::DOUBLE
         ELSE 0.0::DOUBLE END AS cloud
  FROM (
    SELECT _airbyte_raw_id, clouds, CAST(uv_index AS DOUBLE) AS uv,
      CASE WHEN h IS NULL THEN NULL WHEN h BETWEEN 7 AND 19 THEN 1 ELSE 0 END AS is_daylight
    FROM (SELECT *, CAST((((dt + coalesce(CAST(timezone AS INTEGER), 0)) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS h
          FROM api_snapshots)
  )
)
