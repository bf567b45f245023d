SELECT file_name, dt, wind_speed, air_density,
  CASE WHEN wind_speed > 0 THEN 0.5::DOUBLE * air_density * (wind_speed * wind_speed * wind_speed) * 0.4::DOUBLE * 0.9::DOUBLE
       ELSE 0.0::DOUBLE END AS wind_power_wm2
FROM (
  SELECT file_name, dt, wind_speed,
    (100.0::DOUBLE * pressure) * 0.0289644::DOUBLE
      / (8.314462618::DOUBLE * (temp + 273.15::DOUBLE)
         * (1.0::DOUBLE - 1e-7::DOUBLE * (100.0::DOUBLE * pressure) / (temp + 273.15::DOUBLE))) AS air_density
  FROM (SELECT file_name, dt, CAST(struct_extract(wind, 'speed') AS DOUBLE) AS wind_speed,
               CAST(struct_extract(main, 'pressure') AS INTEGER) AS pressure,
               CAST(struct_extract(main, 'temp') AS DOUBLE) AS temp FROM history_records)
)
