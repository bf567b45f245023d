SELECT city, event_year, event_month, count(*) AS hours, sum(power) / 1000 AS measured_kwh_m2,
  count(*) / (24.0 * day(last_day(make_date(event_year, event_month, 1)))) AS coverage,
  sum(power) / 1000 * (24.0 * day(last_day(make_date(event_year, event_month, 1)))) / count(*) AS month_kwh_m2
FROM (SELECT city, event_year, event_month, avg(wind_power_wm2) AS power FROM observations
      WHERE wind_power_wm2 IS NOT NULL AND NOT isnan(wind_power_wm2)
      GROUP BY city, event_year, event_month, date_trunc('hour', event_ts))
GROUP BY city, event_year, event_month
