SELECT city_name, year, month, weather_main, rps_mean, rps_baseline,
  CASE WHEN rps_baseline IS NULL OR abs(rps_baseline) < 1e-6::DOUBLE THEN NULL
       ELSE 100.0::DOUBLE * (rps_mean - rps_baseline) / rps_baseline END AS rps_delta_pct
FROM (
  SELECT city_name, year, month, weather_main, s / n AS rps_mean,
    sum(s) OVER (PARTITION BY city_name, year, month) / sum(n) OVER (PARTITION BY city_name, year, month) AS rps_baseline
  FROM (SELECT city_name, year, month, condition_main AS weather_main, sum(rps_hour) AS s, count(rps_hour) AS n
        FROM hourly GROUP BY city_name, year, month, condition_main)
)
