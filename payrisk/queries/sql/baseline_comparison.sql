SELECT alert_budget, ranker,
    coalesce(list_sum(labels[:alert_budget]), alert_budget * n_pos / nullif(n_accounts, 0)) AS tp,
    alert_budget - tp AS fp, n_pos - tp AS fn, tp / alert_budget AS "precision",
    tp / nullif(n_pos, 0) AS recall, recall * n_accounts / alert_budget AS lift_over_base_rate,
    n_accounts, n_pos
FROM ranked_labels
JOIN (SELECT c.alerts AS alert_budget FROM cutoff_curve c UNION SELECT 100)
    ON alert_budget <= n_accounts OR ranker = 'random_expected'
