WITH period AS (
    SELECT 'train' AS window_name, * FROM train__run_figures
    UNION ALL SELECT 'test', * FROM test__run_figures
), point AS (
    SELECT *, unnest(['pinned', 'own_budget', 'train_budget']) AS operating_point,
        unnest([$alert_cutoff, own_budget, (SELECT own_budget FROM train__run_figures)]) AS cutoff
    FROM period
)
SELECT window_name, operating_point, cutoff, payments, illicit_payments, velocity_threshold,
    len(scores) AS n_accounts, len(illicit_scores) AS n_pos,
    if(cutoff > 0, len([s FOR s IN scores IF s >= cutoff]), NULL) AS alerts,
    if(cutoff > 0, len([s FOR s IN illicit_scores IF s >= cutoff]), NULL) AS tp,
    tp / nullif(alerts, 0) AS "precision", tp / nullif(n_pos, 0) AS recall,
    alerts / nullif(n_accounts, 0) AS alert_share, recall / nullif(alert_share, 0) AS lift
FROM point
