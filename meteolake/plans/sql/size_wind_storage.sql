SELECT city, count(*) AS hours, max(demand) AS demand_w_m2, greatest(max(short), 0.0) AS storage_wh_m2,
  greatest(max(short), 0.0) / nullif(max(demand), 0) AS backup_hours,
  CASE WHEN max(short) > 0 THEN min(slot) FILTER (short = worst) END AS lowest_hour
FROM (
  SELECT *, max(short) OVER (PARTITION BY city) AS worst FROM (
    SELECT *, total - least(0.0, coalesce(min(total) OVER (PARTITION BY city ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS short
    FROM (
      SELECT *, sum(demand - power) OVER (PARTITION BY city ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
      FROM (SELECT *, 0.8 * avg(power) OVER (PARTITION BY city) AS demand
            FROM (SELECT city, date_trunc('hour', event_ts) AS slot, avg(wind_power_wm2) AS power FROM observations
                  WHERE wind_power_wm2 IS NOT NULL AND NOT isnan(wind_power_wm2) GROUP BY ALL)))))
GROUP BY city
