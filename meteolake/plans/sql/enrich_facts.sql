SELECT f.*, c.city_name, d.date, d.year, d.month, d.day
FROM fact_daily f
LEFT JOIN dim_city c ON c.city_key = f.city_key
LEFT JOIN dim_date d ON d.date_key = f.date_key
