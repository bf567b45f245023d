SELECT file_name, dt,
  CASE WHEN coord IS NOT NULL THEN struct_extract(coord, 'lat') ELSE lat END AS lat,
  CASE WHEN coord IS NOT NULL THEN struct_extract(coord, 'lon') ELSE lon END AS lon
FROM history_records
