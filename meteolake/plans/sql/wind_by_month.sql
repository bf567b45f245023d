SELECT city_name, year, month, make_date(year, month, 1) AS month_start,
  avg(wind_idx_mean) AS wind_idx_mean, avg(wind_power_wm2_mean) AS wind_power_wm2_mean
FROM wind_by_hour GROUP BY city_name, year, month
