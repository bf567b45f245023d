SELECT city_name, printf('%04d-%02d', year, month) AS year_month, avg(rps_delta_pct) AS rps_delta_pct_mean
FROM score_by_condition GROUP BY city_name, year, month
ORDER BY city_name, year_month
