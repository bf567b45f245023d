SELECT city, event_month,
  solar_p5 AS solar_p5_city, greatest(solar_p95, solar_p5 + 1e-6::DOUBLE) AS solar_p95_city,
  wind_p5 AS wind_p5_city, greatest(wind_p95, wind_p5 + 1e-6::DOUBLE) AS wind_p95_city
FROM group_percentiles
