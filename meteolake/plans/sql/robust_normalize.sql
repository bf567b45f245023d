SELECT city, event_ts, solar_norm, wind_norm FROM scored
