SELECT "partition", "offset", r.source, r.city, r.lat, r.lon, r.ts, r.datetime_utc, r.temp_c, r.humidity, r.pressure, r.wind_speed
FROM (
  SELECT "partition", "offset",
    CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN
      from_json(txt, '{"source":"VARCHAR","city":"VARCHAR","lat":"DOUBLE","lon":"DOUBLE","ts":"BIGINT","datetime_utc":"VARCHAR","temp_c":"DOUBLE","humidity":"DOUBLE","pressure":"DOUBLE","wind_speed":"DOUBLE"}')
    END AS r
  FROM (SELECT "partition", "offset", decode(value) AS txt FROM reading_messages)
)
