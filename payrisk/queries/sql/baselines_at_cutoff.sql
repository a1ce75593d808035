SELECT ranker, alert_budget,
    coalesce(list_sum(labels[:alert_budget]), alert_budget * n_pos / greatest(n_accounts, 1)) AS tp,
    tp / nullif(alert_budget, 0) AS "precision"
FROM ranked_labels, (SELECT count(*) AS alert_budget FROM alerts)
