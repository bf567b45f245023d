SELECT *, CASE WHEN is_daylight = 1 THEN 0.6::DOUBLE * solar_norm + 0.4::DOUBLE * wind_norm ELSE wind_norm END AS rps_hour
FROM (
  SELECT o.*,
    CASE WHEN o.is_daylight = 0 THEN 0.0::DOUBLE ELSE
      least(greatest(CASE WHEN s_s IS NULL OR isnan(s_s) THEN 0.0::DOUBLE ELSE s_s END, 0.0::DOUBLE), 1.0::DOUBLE) END AS solar_norm,
    least(greatest(CASE WHEN w_s IS NULL OR isnan(w_s) THEN 0.0::DOUBLE ELSE w_s END, 0.0::DOUBLE), 1.0::DOUBLE) AS wind_norm
  FROM (
    SELECT o.*,
      CASE WHEN abs(coalesce(b.solar_p95_city, 1.0::DOUBLE) - coalesce(b.solar_p5_city, 0.0::DOUBLE)) < 1e-9::DOUBLE THEN 0.0::DOUBLE
           ELSE (o.solar_potential_raw - coalesce(b.solar_p5_city, 0.0::DOUBLE))
                / (coalesce(b.solar_p95_city, 1.0::DOUBLE) - coalesce(b.solar_p5_city, 0.0::DOUBLE)) END AS s_s,
      CASE WHEN abs(coalesce(b.wind_p95_city, 1.0::DOUBLE) - coalesce(b.wind_p5_city, 0.0::DOUBLE)) < 1e-9::DOUBLE THEN 0.0::DOUBLE
           ELSE (o.wind_power_wm2 - coalesce(b.wind_p5_city, 0.0::DOUBLE))
                / (coalesce(b.wind_p95_city, 1.0::DOUBLE) - coalesce(b.wind_p5_city, 0.0::DOUBLE)) END AS w_s
    FROM silver o LEFT JOIN calibration_bounds b ON o.city = b.city AND o.event_month = b.event_month
  ) o
)
