-- The looked-up evidence without its freely worded detail.
SELECT risk_rank, risk_score, account_key, bank_name, entity_name, n_alerts, evidence_class,
    evidence_type, txn_id, event_ts, amount_usd, counterparty
FROM evidence_items NATURAL JOIN case_headers
WHERE risk_rank <= 3 OR account_key IN (SELECT r.account_key FROM case_reviews r)
