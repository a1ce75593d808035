WITH member AS (
    SELECT p.*, detectors IS NOT NULL AS has_detector,
        account_key IN (SELECT a.account_key FROM alerts a) AS alerted,
        EXISTS (
            FROM raised_signals r WHERE r.account_key = p.account_key AND r.signal IN detectors
        ) AS matching
    FROM typology_participants p LEFT JOIN known_typologies USING (typology)
)
SELECT typology, nullif(count(DISTINCT attempt_id) FILTER (attempt_id > 0), 0) AS n_attempts,
    if(n_attempts > 0, count(DISTINCT attempt_id) FILTER (alerted), NULL) AS n_attempts_alerted,
    n_attempts_alerted / n_attempts AS attempt_recall,
    count(DISTINCT account_key) AS n_accounts,
    count(DISTINCT account_key) FILTER (alerted) AS n_accounts_alerted,
    n_accounts_alerted / n_accounts AS account_recall,
    if(has_detector, count(DISTINCT attempt_id) FILTER (matching) / n_attempts, NULL)
        AS matching_detector_attempt_recall,
    if(has_detector, count(DISTINCT account_key) FILTER (matching) / n_accounts, NULL)
        AS matching_detector_account_recall
FROM member
GROUP BY typology, has_detector
