SELECT 'train' AS window_name, * FROM train__baselines_at_cutoff
UNION ALL SELECT 'test', * FROM test__baselines_at_cutoff
