WITH found AS (
    SELECT signal, txn_id::VARCHAR AS finding FROM rule_hits
    UNION ALL SELECT detector, account_key FROM fan_events
    UNION ALL SELECT 'gather_scatter', account_key FROM gather_scatter
    UNION ALL SELECT 'cycle_' || len(members), members::VARCHAR FROM closed_walks
    UNION ALL SELECT 'scatter_gather', [source_key, sink_key]::VARCHAR FROM scatter_gather
)
SELECT w.signal AS detector, count(finding) AS n_rows, count(DISTINCT finding) AS n_findings,
    (SELECT count(*) FROM raised_signals r WHERE r.signal = w.signal) AS n_accounts,
    if(w.signal IN (SELECT p.signal FROM payment_rules p),
        count(finding) / (SELECT nullif(count(*), 0) FROM payment_edges), NULL) AS flag_rate
FROM signal_weights w LEFT JOIN found USING (signal)
GROUP BY w.signal
