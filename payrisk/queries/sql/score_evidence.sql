SELECT account_key, signal AS evidence_type, weight
FROM raised_signals SEMI JOIN alerts USING (account_key)
