SELECT account_key, decision AS outcome, review_id, reviewed_at, reviewer,
    count(*) OVER (PARTITION BY account_key) AS n_reviews
FROM (SELECT DISTINCT *, lower(trim(outcome, ' ')) AS decision FROM case_reviews)
WHERE decision IN ('escalate', 'clear', 'more_info')
    AND account_key IS NOT NULL AND reviewed_at IS NOT NULL
QUALIFY rank() OVER (PARTITION BY account_key ORDER BY reviewed_at DESC, review_id DESC) = 1
