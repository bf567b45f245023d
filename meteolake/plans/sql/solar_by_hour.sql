SELECT city_name, year, month, local_hour,
  avg(solar_norm) AS solar_idx_mean, avg(clouds_pct) AS avg_clouds, avg(precip_1h) AS precip_1h_mean,
  CAST(count(DISTINCT date_key) AS BIGINT) AS obs_days
FROM hourly WHERE is_daylight = 1
GROUP BY city_name, year, month, local_hour
ORDER BY city_name, year, month, local_hour
