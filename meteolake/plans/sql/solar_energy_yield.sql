SELECT city, event_year, event_month, clear_kwh_m2, clearness, clear_kwh_m2 * clearness AS month_kwh_m2
FROM (SELECT city, CAST(year(event_date) AS INTEGER) AS event_year, CAST(month(event_date) AS INTEGER) AS event_month, sum(clear) / 1000 AS clear_kwh_m2,
        sum(clear * (1 - 0.75 * c ** 3.4)) / nullif(sum(clear) FILTER (c IS NOT NULL), 0) AS clearness
      FROM clear_sky LEFT JOIN (SELECT city, event_date, hour, avg(clouds_pct / 100.0) AS c FROM observations WHERE clouds_pct BETWEEN 0 AND 100 GROUP BY ALL)
        USING (city, event_date, hour)
      GROUP BY ALL)
WHERE clearness IS NOT NULL
