SELECT city, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) FILTER (landed) AS bronze_instants, count(*) FILTER (stored) AS silver_instants,
  count(*) FILTER (landed AND NOT stored) AS missing, count(*) FILTER (stored AND NOT landed) AS unexplained,
  count(*) FILTER (landed AND stored AND NOT agrees) AS outdated
FROM (
  SELECT coalesce(b.city, o.city) AS city, coalesce(b.event_ts, o.event_ts) AS event_ts, bool_or(b.city IS NOT NULL) AS landed, bool_or(o.city IS NOT NULL) AS stored,
    bool_or(b.temp IS NOT DISTINCT FROM o.temp AND b.humidity IS NOT DISTINCT FROM o.humidity AND b.pressure IS NOT DISTINCT FROM o.pressure
            AND b.wind_speed IS NOT DISTINCT FROM o.wind_speed) AS agrees
  FROM (SELECT * FROM bronze_measures QUALIFY landed_us = max(landed_us) OVER (PARTITION BY city, event_ts)) b
    FULL JOIN observations o ON b.city = o.city AND b.event_ts = o.event_ts
  GROUP BY ALL)
GROUP BY ALL
