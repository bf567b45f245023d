SELECT t.city_name, t.date, t.rps_day AS rps_today, l.rps_day AS rps_last_year,
  t.rps_day - l.rps_day AS diff_abs,
  CASE WHEN l.rps_day IS NULL OR abs(l.rps_day) < 1e-6::DOUBLE THEN NULL
       ELSE 100.0::DOUBLE * (t.rps_day - l.rps_day) / l.rps_day END AS diff_pct
FROM enrich_facts t
LEFT JOIN enrich_facts l ON l.city_name = t.city_name AND l.date = CAST(t.date - INTERVAL 12 MONTH AS DATE)
WHERE t.date = (
  SELECT max(a.date) FROM enrich_facts a JOIN enrich_facts b
    ON a.city_name = b.city_name AND b.date = CAST(a.date - INTERVAL 12 MONTH AS DATE)
  WHERE year(a.date) = 2025)
