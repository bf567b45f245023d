SELECT * EXCLUDE (rn, landed_us, tiebreak) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city, event_ts ORDER BY landed_us DESC, tiebreak DESC,
        event_date DESC NULLS LAST, hour DESC NULLS LAST, timezone_off DESC NULLS LAST,
        local_ts DESC NULLS LAST, local_hour DESC NULLS LAST, is_daylight DESC NULLS LAST,
        event_year DESC NULLS LAST, event_month DESC NULLS LAST, event_day DESC NULLS LAST,
        lat DESC NULLS LAST, lon DESC NULLS LAST, temp DESC NULLS LAST,
        feels_like DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_deg DESC NULLS LAST, clouds_pct DESC NULLS LAST, rain_1h DESC NULLS LAST, snow_1h DESC NULLS LAST, precip_1h DESC NULLS LAST, weather_main DESC NULLS LAST, weather_desc DESC NULLS LAST, uv_index DESC NULLS LAST, solar_uv_proxy DESC NULLS LAST, solar_cloud_proxy DESC NULLS LAST, solar_potential_raw DESC NULLS LAST, air_density DESC NULLS LAST, wind_power_wm2 DESC NULLS LAST, cloud_bin DESC NULLS LAST, wind_bin DESC NULLS LAST, humidity_bin DESC NULLS LAST, src_system DESC NULLS LAST) AS rn
  FROM (
    SELECT city, event_ts, event_date, hour, timezone_off, local_ts, local_hour, is_daylight,
      event_year, event_month, event_day, lat, lon, temp, feels_like, humidity, pressure, wind_speed,
      wind_deg, clouds_pct, rain_1h, snow_1h, rain_1h + snow_1h AS precip_1h, weather_main, weather_desc,
      uv_index, uv_index AS solar_uv_proxy, cloud AS solar_cloud_proxy,
      coalesce(uv_index, cloud) AS solar_potential_raw, air_density,
      CASE WHEN wind_speed > 0 THEN 0.5::DOUBLE * air_density * (wind_speed * wind_speed * wind_speed) * 0.4::DOUBLE * 0.9::DOUBLE
           ELSE 0.0::DOUBLE END AS wind_power_wm2,
      CASE WHEN clouds_pct IS NULL THEN NULL WHEN clouds_pct < 20 THEN '<20' WHEN clouds_pct < 40 THEN '20-40'
           WHEN clouds_pct < 60 THEN '40-60' WHEN clouds_pct < 80 THEN '60-80' ELSE '80+' END AS cloud_bin,
      CASE WHEN wind_speed IS NULL THEN NULL WHEN wind_speed < 2.5 THEN '<2.5' WHEN wind_speed < 5.0 THEN '2.5-5.0'
           WHEN wind_speed < 7.5 THEN '5.0-7.5' WHEN wind_speed < 10.0 THEN '7.5-10.0' ELSE '10.0+' END AS wind_bin,
      CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 20 THEN '<20' WHEN humidity < 40 THEN '20-40'
           WHEN humidity < 60 THEN '40-60' WHEN humidity < 80 THEN '60-80' ELSE '80+' END AS humidity_bin,
      src_system, CAST(NULL AS TIMESTAMPTZ) AS etl_run_ts, landed_us, tiebreak
    FROM (
      SELECT *,
        CASE WHEN uv_index IS NULL AND is_daylight = 1 THEN 1.0::DOUBLE - clouds_pct / 100.0::DOUBLE ELSE 0.0::DOUBLE END AS cloud,
        (100.0::DOUBLE * pressure) * 0.0289644::DOUBLE
          / (8.314462618::DOUBLE * (temp + 273.15::DOUBLE)
             * (1.0::DOUBLE - 1e-7::DOUBLE * (100.0::DOUBLE * pressure) / (temp + 273.15::DOUBLE))) AS air_density
      FROM (
        SELECT s.city, b.src_system, to_timestamp(b.dt) AS event_ts, d AS event_date,
          CAST((((b.dt % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour,
          off AS timezone_off, to_timestamp(b.dt + off) AS local_ts, lh AS local_hour,
          CASE WHEN lh IS NULL THEN NULL WHEN lh BETWEEN 7 AND 19 THEN 1 ELSE 0 END AS is_daylight,
          CAST(year(d) AS INTEGER) AS event_year, CAST(month(d) AS INTEGER) AS event_month,
          CAST(day(d) AS INTEGER) AS event_day, b.lat, b.lon,
          CAST(struct_extract(b.main, 'temp') AS DOUBLE) AS temp,
          CAST(struct_extract(b.main, 'feels_like') AS DOUBLE) AS feels_like,
          CAST(struct_extract(b.main, 'humidity') AS INTEGER) AS humidity,
          CAST(struct_extract(b.main, 'pressure') AS INTEGER) AS pressure,
          CAST(struct_extract(b.wind, 'speed') AS DOUBLE) AS wind_speed,
          CAST(struct_extract(b.wind, 'deg') AS INTEGER) AS wind_deg,
          CAST(struct_extract(b.clouds, 'all') AS INTEGER) AS clouds_pct,
          b.rain_1h, b.snow_1h,
          struct_extract(b.weather[1], 'main') AS weather_main,
          struct_extract(b.weather[1], 'description') AS weather_desc,
          b.uv_index, b.landed_us, b.tiebreak
        FROM (
          SELECT *, coalesce(CAST(timezone AS INTEGER), 0) AS off,
            CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS d,
            CAST((((dt + coalesce(CAST(timezone AS INTEGER), 0)) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS lh
          FROM bronze_rows
        ) b LEFT JOIN station_lookup s ON s.src = b.src_system AND s.prefix = b.prefix
      )
    )
  )
) WHERE event_ts IS NULL OR rn = 1
