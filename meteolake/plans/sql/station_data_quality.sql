SELECT city, event_year, event_month, readings, hours_covered,
  hours_covered / (day(last_day(make_date(event_year, event_month, 1))) * 24) AS hour_coverage,
  readings / hours_covered AS readings_per_hour,
  rows_missing_measures, rows_missing_condition, rows_with_uv
FROM (
  SELECT city, event_year, event_month, CAST(count(*) AS BIGINT) AS readings,
    CAST(count(DISTINCT floor(epoch(event_ts) / 3600)) AS BIGINT) AS hours_covered,
    CAST(count(*) FILTER (WHERE temp IS NULL OR pressure IS NULL OR humidity IS NULL OR wind_speed IS NULL
                          OR clouds_pct IS NULL) AS BIGINT) AS rows_missing_measures,
    CAST(count(*) FILTER (WHERE weather_main IS NULL) AS BIGINT) AS rows_missing_condition,
    CAST(count(*) FILTER (WHERE uv_index IS NOT NULL AND NOT isnan(uv_index)) AS BIGINT) AS rows_with_uv
  FROM observations GROUP BY city, event_year, event_month
)
