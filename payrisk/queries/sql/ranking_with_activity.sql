SELECT account_key, risk_rank, risk_score, n_flag_types, n_txns_out, n_txns_in, usd_out, usd_in
FROM account_risk
