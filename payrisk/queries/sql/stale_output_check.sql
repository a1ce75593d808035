SELECT account_key, problem, risk_score AS stored_score, expected_score
FROM (
    SELECT *, unnest([
        if(expected_score <> risk_score, 'score_mismatch', NULL),
        if(expected_score >= 6 AND risk_score < 6, 'alert_without_evidence', NULL),
        if(expected_score < 6 AND risk_score >= 6, 'evidence_without_alert', NULL)
    ]) AS problem
    FROM (
        SELECT *, risk_score - f_round_amount - f_cross_currency + f_cycle_2 AS expected_score
        FROM account_risk
    )
)
WHERE problem IS NOT NULL
