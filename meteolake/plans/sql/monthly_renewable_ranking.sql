SELECT year, month, printf('%04d-%02d', year, month) AS year_month, city_name, rps_day_mean, days,
  CAST(rank() OVER (PARTITION BY year, month ORDER BY rps_day_mean DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT year, month, city_name, avg(rps_day) AS rps_day_mean, CAST(count(*) AS BIGINT) AS days
      FROM enrich_facts GROUP BY year, month, city_name)
