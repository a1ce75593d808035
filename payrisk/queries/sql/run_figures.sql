-- One row with a run's counts, its thresholds and the scores of all and of illicit accounts.
SELECT (SELECT count(*) FROM payment_edges) AS payments,
    (SELECT count(*) FROM payment_edges WHERE is_laundering = 1) AS illicit_payments,
    (SELECT v.velocity_threshold FROM velocity_threshold v) AS velocity_threshold,
    (SELECT cutoff FROM cutoff_curve WHERE is_budget_rule_cutoff) AS own_budget,
    ARRAY(SELECT risk_score FROM account_risk) AS scores,
    ARRAY(SELECT risk_score FROM account_risk WHERE is_laundering_account) AS illicit_scores
