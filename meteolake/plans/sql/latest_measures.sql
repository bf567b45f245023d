SELECT * FROM bronze_measures QUALIFY row_number() OVER (PARTITION BY src_system, city, event_ts
    ORDER BY landed_us DESC, tiebreak DESC, temp DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST, wind_speed DESC NULLS LAST) = 1
