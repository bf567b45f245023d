SELECT manual_prefix AS prefix, 'manual' AS src, min(city) AS city FROM stations WHERE manual_prefix IS NOT NULL GROUP BY manual_prefix
UNION ALL
SELECT api_prefix, 'airbyte', min(city) FROM stations WHERE api_prefix IS NOT NULL GROUP BY api_prefix
