SELECT * FROM (SELECT city_name, date, 'hot' AS type, max_temp AS temp FROM hottest_days
               ORDER BY max_temp DESC NULLS LAST, date ASC NULLS LAST, city_name ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT * FROM (SELECT city_name, date, 'cold' AS type, min_temp AS temp FROM coldest_days
               ORDER BY min_temp ASC NULLS LAST, date ASC NULLS LAST, city_name ASC NULLS LAST LIMIT 5)
