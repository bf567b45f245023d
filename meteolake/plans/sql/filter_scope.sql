SELECT * FROM observations WHERE event_year IN (2024) AND event_month IN (6, 7, 8)
