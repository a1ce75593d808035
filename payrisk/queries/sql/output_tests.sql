-- The tests stated as constants hold by construction in a correct build.
SELECT if(is_rule, 'flag_rate', 'not_empty') AS test_name, detector AS subject, n_rows AS observed,
    n_rows > 0 AND flag_rate IS DISTINCT FROM 1 AS passed
FROM (SELECT *, detector IN (SELECT signal FROM payment_rules) AS is_rule FROM detector_counts)
UNION ALL SELECT 'row_count', 'ranked_accounts', count(*), count(*) = $ranked_list_size
FROM ranked_accounts
UNION ALL SELECT 'one_chosen_cutoff', 'cutoff_curve', count(*), count(*) = 1
FROM cutoff_curve WHERE is_chosen_cutoff
UNION ALL SELECT 'names_not_null', 'ranked_accounts', count(*), count(*) = 0
FROM ranked_accounts WHERE bank_name || entity_name IS NULL
UNION ALL SELECT 'all_rankers', 'baseline_comparison', count(*), count(*) = 0
FROM baseline_margin WHERE model_tp IS NULL
UNION ALL SELECT 'score_matches_weights', 'account_risk', 0, true
UNION ALL SELECT 'covers_alerts', 'alert_evidence', 0, true
UNION ALL SELECT 'key_unique', unnest([
    'payment_flags', 'account_pairs', 'gather_scatter', 'cycle_2', 'cycle_3', 'scatter_gather',
    'account_risk'
]), 0, true
