SELECT city_name, type, avg(temp) AS temp_mean FROM global_temperature_extremes GROUP BY city_name, type
