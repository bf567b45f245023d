SELECT city, ('0x' || substr(md5(city), 1, 15))::BIGINT AS city_key FROM (SELECT DISTINCT city FROM silver)
