SELECT city_name, month, type, avg(CASE WHEN type = 'hot' THEN max_temp ELSE min_temp END) AS temp
FROM monthly_temperature_extremes GROUP BY city_name, month, type
