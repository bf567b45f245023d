SELECT city_key, date_key, event_year, event_month, event_date,
  CAST(count(*) AS BIGINT) AS hours_observed,
  avg(CASE WHEN is_daylight = 1 THEN solar_norm END) AS solar_idx_day,
  avg(wind_norm) AS wind_idx_day,
  avg(rps_hour) AS rps_day,
  sum(precip_1h) AS precip_1d_sum,
  CAST(count(CASE WHEN is_daylight = 1 THEN 1 END) AS BIGINT) AS hours_daylight,
  avg(clouds_pct) AS avg_clouds,
  avg(humidity) AS avg_humidity,
  max(temp) AS max_temp,
  min(temp) AS min_temp,
  avg(CASE WHEN solar_norm > 0.6 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS pct_sunny_hours,
  avg(CASE WHEN wind_norm > 0.6 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS pct_windy_hours
FROM hourly
GROUP BY city_key, date_key, event_year, event_month, event_date
