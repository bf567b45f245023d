SELECT city_name, local_hour, solar_mean, solar_std, solar_mean - solar_std AS band_low, solar_mean + solar_std AS band_high
FROM (SELECT city_name, local_hour, avg(solar_idx_mean) AS solar_mean, stddev_samp(solar_idx_mean) AS solar_std
      FROM solar_by_hour GROUP BY city_name, local_hour)
