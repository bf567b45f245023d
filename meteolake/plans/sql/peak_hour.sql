SELECT city_name, measure, peak_hour, peak_value FROM (
  SELECT city_name, measure, local_hour AS peak_hour, value AS peak_value,
    row_number() OVER (PARTITION BY city_name, measure ORDER BY value DESC NULLS LAST, local_hour ASC) AS rn
  FROM (
    SELECT city_name, 'solar' AS measure, local_hour, avg(solar_idx_mean) AS value FROM solar_by_hour GROUP BY city_name, local_hour
    UNION ALL
    SELECT city_name, 'wind', local_hour, avg(wind_idx_mean) FROM wind_by_hour GROUP BY city_name, local_hour
  )
) WHERE rn = 1
