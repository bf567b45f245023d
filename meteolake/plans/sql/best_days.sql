SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, year, month ORDER BY rps_day DESC NULLS LAST, date ASC NULLS LAST, city_name ASC NULLS LAST) AS rk
  FROM enrich_facts
) WHERE rk <= 5
