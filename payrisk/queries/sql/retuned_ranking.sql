SELECT account_key, risk_rank, risk_score, n_flag_types, COLUMNS('^f_'), n_txns_out, n_txns_in
FROM retuned__account_risk
