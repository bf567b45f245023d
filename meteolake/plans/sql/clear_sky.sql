SELECT city, d AS event_date, h AS hour, CASE WHEN s > 0.01 THEN 1098 * s * exp(-0.057 / s) ELSE 0 END AS clear
FROM (
  SELECT city, d, h, sin(radians(lat)) * sin(radians(tilt)) + cos(radians(lat)) * cos(radians(tilt)) * cos(radians(15 * (h - 11.5) + lon)) AS s
  FROM (SELECT s.city, s.lat, s.lon, CAST(d AS DATE) AS d, h, 23.45 * sin(radians(360 * (284 + dayofyear(d)) / 365.0)) AS tilt
        FROM (SELECT city, arg_min(lat, station_id) AS lat, arg_min(lon, station_id) AS lon FROM stations GROUP BY city) s,
          (SELECT unnest(generate_series(min(date_trunc('month', event_date)), max(last_day(event_date)), INTERVAL 1 DAY)) AS d FROM observations),
          range(24) r(h)))
