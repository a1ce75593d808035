WITH alerted AS (
    SELECT risk_rank, account_key, risk_score, n_txns_out, n_txns_in, is_laundering_account
    FROM account_risk
    WHERE risk_score >= $alert_cutoff
)
(SELECT 'rank' AS selected_by, * FROM alerted ORDER BY risk_rank LIMIT 3)
UNION ALL
(SELECT 'top_false_positive', * FROM alerted WHERE NOT is_laundering_account ORDER BY 2 LIMIT 1)
