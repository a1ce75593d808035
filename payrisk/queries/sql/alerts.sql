SELECT * EXCLUDE (n_flag_types) FROM ranking_with_activity WHERE risk_score >= $alert_cutoff
