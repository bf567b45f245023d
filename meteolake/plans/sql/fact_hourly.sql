SELECT date_key, city_key, weather_key, event_date, event_year, event_month, local_hour, is_daylight,
  solar_norm, wind_norm, rps_hour, wind_power_wm2, wind_speed, clouds_pct, precip_1h, humidity, temp, feels_like
FROM hourly
