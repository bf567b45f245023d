SELECT file_name, dt, pressure, temp,
  (100.0::DOUBLE * pressure) * 0.0289644::DOUBLE
    / (8.314462618::DOUBLE * (temp + 273.15::DOUBLE)
       * (1.0::DOUBLE - 1e-7::DOUBLE * (100.0::DOUBLE * pressure) / (temp + 273.15::DOUBLE))) AS air_density
FROM (SELECT file_name, dt, CAST(struct_extract(main, 'pressure') AS INTEGER) AS pressure,
             CAST(struct_extract(main, 'temp') AS DOUBLE) AS temp FROM history_records)
