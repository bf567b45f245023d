SELECT city_name, year, month, printf('%04d-%02d', year, month) AS year_month, avg(solar_idx_mean) AS solar_idx_mean
FROM solar_by_hour GROUP BY city_name, year, month
