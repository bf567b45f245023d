SELECT city_name, year, month, local_hour, avg(wind_norm) AS wind_idx_mean, avg(wind_power_wm2) AS wind_power_wm2_mean
FROM hourly
GROUP BY city_name, year, month, local_hour
ORDER BY city_name, year, month, local_hour
