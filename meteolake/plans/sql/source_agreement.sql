SELECT city, count(*) AS snapshots, count(*) FILTER (found) AS pairs, avg(t) AS temp_bias, sqrt(avg(t * t)) AS temp_rmse,
  avg(w) AS wind_speed_bias, sqrt(avg(w * w)) AS wind_speed_rmse, avg(p) AS pressure_bias
FROM (
  SELECT a.city, h.city IS NOT NULL AS found, a.temp - h.temp AS t, a.wind_speed - h.wind_speed AS w, a.pressure - h.pressure AS p
  FROM (SELECT * FROM latest_measures WHERE src_system = 'airbyte') a LEFT JOIN (SELECT * FROM latest_measures WHERE src_system = 'manual') h
    ON a.city = h.city AND abs(epoch(a.event_ts) - epoch(h.event_ts)) <= 1800
  QUALIFY row_number() OVER (PARTITION BY a.city, a.event_ts ORDER BY abs(epoch(a.event_ts) - epoch(h.event_ts)), h.event_ts) = 1)
GROUP BY city
