WITH confusion AS (
    SELECT cutoff,
        count(*) FILTER (risk_score >= cutoff AND is_laundering_account) AS tp,
        count(*) FILTER (risk_score >= cutoff AND NOT is_laundering_account) AS fp,
        count(*) FILTER (risk_score < cutoff AND is_laundering_account) AS fn,
        count(*) AS n_accounts
    FROM account_risk, (SELECT DISTINCT risk_score AS cutoff FROM account_risk WHERE cutoff > 0)
    GROUP BY ALL
)
SELECT cutoff, tp + fp AS alerts, tp, fp, fn, tp / (tp + fp) AS "precision",
    tp / nullif(tp + fn, 0) AS recall, (tp + fp) / n_accounts AS alert_share,
    recall / alert_share AS lift_over_base_rate, n_accounts, tp + fn AS n_pos,
    cutoff = $alert_cutoff AS is_chosen_cutoff,
    cutoff = min(cutoff) FILTER (alert_share <= $alert_budget_share) OVER () AS is_budget_rule_cutoff
FROM confusion
