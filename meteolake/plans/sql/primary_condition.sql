SELECT file_name, dt,
  struct_extract(weather[1], 'main') AS weather_main,
  struct_extract(weather[1], 'description') AS weather_desc
FROM history_records
