SELECT h.manual_prefix AS prefix, h.dt, s.city, 'manual' AS src_system, CAST(NULL AS TIMESTAMPTZ) AS etl_run_ts
FROM history_records h LEFT JOIN station_lookup s ON s.src = 'manual' AND s.prefix = h.manual_prefix
UNION ALL
SELECT a.api_prefix, a.dt, s.city, 'airbyte', CAST(NULL AS TIMESTAMPTZ)
FROM api_snapshots a LEFT JOIN station_lookup s ON s.src = 'airbyte' AND s.prefix = a.api_prefix
