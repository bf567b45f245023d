SELECT file_name, dt, clouds_pct, wind_speed, humidity,
  CASE WHEN clouds_pct IS NULL THEN NULL WHEN clouds_pct < 20 THEN '<20' WHEN clouds_pct < 40 THEN '20-40'
       WHEN clouds_pct < 60 THEN '40-60' WHEN clouds_pct < 80 THEN '60-80' ELSE '80+' END AS cloud_bin,
  CASE WHEN wind_speed IS NULL THEN NULL WHEN wind_speed < 2.5 THEN '<2.5' WHEN wind_speed < 5.0 THEN '2.5-5.0'
       WHEN wind_speed < 7.5 THEN '5.0-7.5' WHEN wind_speed < 10.0 THEN '7.5-10.0' ELSE '10.0+' END AS wind_bin,
  CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 20 THEN '<20' WHEN humidity < 40 THEN '20-40'
       WHEN humidity < 60 THEN '40-60' WHEN humidity < 80 THEN '60-80' ELSE '80+' END AS humidity_bin
FROM (SELECT file_name, dt, CAST(struct_extract(clouds, 'all') AS INTEGER) AS clouds_pct,
             CAST(struct_extract(wind, 'speed') AS DOUBLE) AS wind_speed,
             CAST(struct_extract(main, 'humidity') AS INTEGER) AS humidity FROM history_records)
