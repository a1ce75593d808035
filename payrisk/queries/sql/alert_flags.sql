SELECT account_key, risk_score, n_flag_types, COLUMNS('^f_')
FROM account_risk
WHERE risk_score >= $alert_cutoff
