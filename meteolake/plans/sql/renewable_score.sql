SELECT city, event_ts, is_daylight, solar_norm, wind_norm, rps_hour FROM scored
