SELECT * EXCLUDE (ok),
  CASE WHEN ok THEN substr(datetime_utc, 1, 4) END AS year,
  CASE WHEN ok THEN substr(datetime_utc, 6, 2) END AS month,
  CASE WHEN ok THEN substr(datetime_utc, 9, 2) END AS day
FROM (
  SELECT *, coalesce(regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                     AND try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) AS ok
  FROM decode_readings
) x
