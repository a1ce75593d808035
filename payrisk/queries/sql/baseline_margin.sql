SELECT alert_budget, model AS model_tp, txn_count AS txn_count_tp, usd_volume AS usd_volume_tp,
    random_expected AS random_tp,
    model / nullif(greatest(txn_count, usd_volume), 0) AS model_vs_best_baseline
FROM (SELECT alert_budget, ranker, tp FROM baseline_comparison)
PIVOT (first(tp) FOR ranker IN ('model', 'txn_count', 'usd_volume', 'random_expected'))
