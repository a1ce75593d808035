SELECT 'stage_payments' AS table_name, count(*) AS n_rows FROM stage_payments
UNION ALL SELECT 'stage_accounts', count(*) FROM stage_accounts
UNION ALL SELECT 'stage_attempts', count(*) FROM stage_attempts
UNION ALL SELECT 'fx_rates', count(*) FROM fx_rates
UNION ALL SELECT 'payments_usd', count(*) FROM payments_usd
UNION ALL SELECT 'payment_edges', count(*) FROM payment_edges
UNION ALL SELECT 'attempt_payments', count(*) FROM attempt_payments
UNION ALL SELECT 'structuring_band', count(*) FROM structuring_band
UNION ALL SELECT 'structuring_24h', count(*) FROM structuring_24h
UNION ALL SELECT 'pass_through', count(*) FROM pass_through
UNION ALL SELECT 'high_velocity', count(*) FROM high_velocity
UNION ALL SELECT 'round_amount', count(*) FROM round_amount
UNION ALL SELECT 'cross_currency', count(*) FROM cross_currency
UNION ALL SELECT 'payment_flags', count(*) FROM payment_flags
UNION ALL SELECT 'account_pairs', count(*) FROM account_pairs
UNION ALL SELECT 'fan_out', count(*) FROM fan_out
UNION ALL SELECT 'fan_in', count(*) FROM fan_in
UNION ALL SELECT 'gather_scatter', count(*) FROM gather_scatter
UNION ALL SELECT 'cycle_2', count(*) FROM cycle_2
UNION ALL SELECT 'cycle_3', count(*) FROM cycle_3
UNION ALL SELECT 'scatter_gather', count(*) FROM scatter_gather
UNION ALL SELECT 'account_risk', count(*) FROM account_risk
UNION ALL SELECT 'ranked_accounts', count(*) FROM ranked_accounts
UNION ALL SELECT 'alert_evidence', count(*) FROM evidence_items
UNION ALL SELECT 'cutoff_curve', count(*) FROM cutoff_curve
UNION ALL SELECT 'flag_performance', count(*) FROM flag_performance
UNION ALL SELECT 'typology_recall', count(*) FROM typology_recall
UNION ALL SELECT 'baseline_comparison', count(*) FROM baseline_comparison
