SELECT 'train' AS window_name, * FROM train__ablations
UNION ALL SELECT 'test', * FROM test__ablations
