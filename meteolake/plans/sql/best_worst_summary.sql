SELECT city_name, type, avg(rps_day) AS rps_day_mean FROM tagged_extremes
WHERE type IN ('best', 'worst') GROUP BY city_name, type
