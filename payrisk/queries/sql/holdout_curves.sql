SELECT 'train' AS window_name, * FROM train__cutoff_curve
UNION ALL SELECT 'test', * FROM test__cutoff_curve
