SELECT h.manual_prefix AS prefix, 'manual' AS src_system, h.dt, h.timezone,
  CASE WHEN h.coord IS NOT NULL THEN struct_extract(h.coord, 'lat') ELSE h.lat END AS lat,
  CASE WHEN h.coord IS NOT NULL THEN struct_extract(h.coord, 'lon') ELSE h.lon END AS lon,
  h.main, h.wind, h.clouds, h.weather,
  coalesce(CAST(struct_extract(h.rain, '1h') AS DOUBLE), 0.0::DOUBLE) AS rain_1h,
  coalesce(CAST(struct_extract(h.snow, '1h') AS DOUBLE), 0.0::DOUBLE) AS snow_1h,
  CAST(NULL AS DOUBLE) AS uv_index,
  CAST(epoch(CAST(h.ingest_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS landed_us,
  h.file_name AS tiebreak
FROM history_records h
UNION ALL
SELECT a.api_prefix, 'airbyte', a.dt, a.timezone,
  struct_extract(a.coord, 'lat'), struct_extract(a.coord, 'lon'),
  struct_pack("temp" := struct_extract(a.main, 'temp'), feels_like := struct_extract(a.main, 'feels_like'),
              temp_min := struct_extract(a.main, 'temp_min'), temp_max := struct_extract(a.main, 'temp_max'),
              pressure := struct_extract(a.main, 'pressure'), humidity := struct_extract(a.main, 'humidity')),
  a.wind, a.clouds, a.weather,
  coalesce(CAST(struct_extract(a.rain, '_1h') AS DOUBLE), 0.0::DOUBLE),
  coalesce(CAST(struct_extract(a.snow, '_1h') AS DOUBLE), 0.0::DOUBLE),
  CAST(a.uv_index AS DOUBLE),
  epoch_us(a._airbyte_extracted_at),
  a._airbyte_raw_id
FROM api_snapshots a
