WITH sized AS (SELECT *, n_txns_out + n_txns_in AS size FROM account_risk)
SELECT cohort, count(size) AS n_accounts,
    count(*) FILTER (
        size >= (SELECT list(size ORDER BY size)[ceil(count(*) * 0.99)::BIGINT] FROM sized)
    ) AS n_busy,
    median(size) AS median_txns
FROM (VALUES ('all'), ('alerted'), ('illicit'), ('unflagged'), ('top_100')) cohorts(cohort)
LEFT JOIN sized ON CASE cohort
    WHEN 'alerted' THEN risk_score >= $alert_cutoff
    WHEN 'illicit' THEN is_laundering_account
    WHEN 'unflagged' THEN risk_score = 0
    WHEN 'top_100' THEN risk_rank <= 100
    ELSE true
END
GROUP BY cohort
