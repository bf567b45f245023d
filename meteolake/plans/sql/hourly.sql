SELECT *,
  CAST(year(event_date) * 10000 + month(event_date) * 100 + day(event_date) AS INTEGER) AS date_key,
  ('0x' || substr(md5(city), 1, 15))::BIGINT AS city_key,
  ('0x' || substr(md5(coalesce(weather_main, 'Unknown') || '_' || coalesce(weather_desc, 'Unknown')), 1, 15))::BIGINT AS weather_key,
  coalesce(weather_main, 'Unknown') AS condition_main,
  city AS city_name, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month
FROM scored
