SELECT city_name, year, month, 'hot' AS type, max(max_temp) AS max_temp, CAST(NULL AS DOUBLE) AS min_temp
FROM hottest_days GROUP BY city_name, year, month
UNION ALL
SELECT city_name, year, month, 'cold', CAST(NULL AS DOUBLE), min(min_temp)
FROM coldest_days GROUP BY city_name, year, month
