WITH attempt AS (
    SELECT bool_or(account_key IN (SELECT a.account_key FROM alerts a)) AS caught
    FROM typology_participants
    WHERE attempt_id > 0
    GROUP BY attempt_id
)
SELECT count(*) AS n_accounts, count(*) FILTER (is_laundering_account) AS n_pos,
    count(*) FILTER (risk_score >= $alert_cutoff) AS alerts,
    count(*) FILTER (risk_score >= $alert_cutoff AND is_laundering_account) AS tp,
    alerts - tp AS fp, n_pos - tp AS fn, tp / nullif(alerts, 0) AS "precision",
    tp / nullif(n_pos, 0) AS recall, recall * n_accounts / nullif(alerts, 0) AS lift_over_base_rate,
    avg(is_laundering_account::INTEGER) FILTER (risk_rank <= 10) AS precision_top_10,
    avg(is_laundering_account::INTEGER) FILTER (risk_rank <= 100) AS precision_top_100,
    (SELECT count(*) FROM attempt) AS n_attempts,
    (SELECT count(*) FROM attempt WHERE caught) AS n_attempts_alerted,
    (SELECT avg(caught::INTEGER) FROM attempt) AS attempt_recall
FROM account_risk
