SELECT g.city, g.event_month,
  max(CASE WHEN r.measure = 'solar' AND r.pct = 5 THEN r.v END) AS solar_p5,
  max(CASE WHEN r.measure = 'solar' AND r.pct = 95 THEN r.v END) AS solar_p95,
  max(CASE WHEN r.measure = 'wind' AND r.pct = 5 THEN r.v END) AS wind_p5,
  max(CASE WHEN r.measure = 'wind' AND r.pct = 95 THEN r.v END) AS wind_p95
FROM (SELECT DISTINCT city, event_month FROM silver) g
LEFT JOIN (
  SELECT x.city, x.event_month, x.measure, p.pct, x.v FROM (
    SELECT city, event_month, measure, v,
      row_number() OVER (PARTITION BY city, event_month, measure ORDER BY v) AS rn,
      count(*) OVER (PARTITION BY city, event_month, measure) AS n
    FROM (
      SELECT city, event_month, 'solar' AS measure, solar_potential_raw AS v FROM silver
      UNION ALL SELECT city, event_month, 'wind', wind_power_wm2 FROM silver
    ) WHERE v IS NOT NULL AND NOT isnan(v)
  ) x JOIN (SELECT 5 AS pct UNION ALL SELECT 95) p ON x.rn = (x.n * p.pct + 99) // 100
) r ON r.city = g.city AND r.event_month = g.event_month
GROUP BY g.city, g.event_month
