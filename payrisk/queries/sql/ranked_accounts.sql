SELECT risk_rank, account_key, bank_name, entity_name, risk_score, n_flag_types, $flags_by_weight,
    COLUMNS('^n_txns_'), round(COLUMNS('^usd_'), 2)
FROM (FROM account_risk ORDER BY risk_rank LIMIT $ranked_list_size) NATURAL JOIN stage_accounts
