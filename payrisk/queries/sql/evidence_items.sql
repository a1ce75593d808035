-- The evidence ledger without its freely worded detail.
SELECT risk_rank, risk_score, account_key, evidence_class, evidence_type, txn_id::VARCHAR AS txn_id,
    event_ts, round(amount_usd, 2) AS amount_usd, counterparty
FROM (
    SELECT 'score' AS evidence_class, * FROM score_evidence
    UNION ALL BY NAME SELECT 'transaction' AS evidence_class, * FROM payment_evidence
    UNION ALL BY NAME SELECT 'network' AS evidence_class, * FROM network_evidence
    UNION ALL BY NAME
    SELECT 'profile' AS evidence_class, 'activity' AS evidence_type, account_key,
        usd_out + usd_in AS amount_usd
    FROM alerts
)
JOIN alerts USING (account_key)
