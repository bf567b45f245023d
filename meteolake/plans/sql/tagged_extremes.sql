SELECT *, 'best' AS type FROM best_days
UNION ALL SELECT *, 'worst' FROM worst_days
UNION ALL SELECT *, 'hot' FROM hottest_days
UNION ALL SELECT *, 'cold' FROM coldest_days
