WITH grid AS (
    FROM (VALUES ('fan_out'), ('fan_in')) d(detector), (VALUES (24), (72), (168)) h(window_hours),
        (VALUES (3), (5), (8), (12), (20)) k(fan_k)
), caught AS (
    SELECT DISTINCT detector, window_hours, fan_k, account_key
    FROM first_contacts this JOIN first_contacts other USING (detector, account_key)
    JOIN grid USING (detector)
    WHERE date_diff('minute', other.first_ts, this.first_ts) BETWEEN 0 AND 60 * window_hours
    GROUP BY detector, window_hours, fan_k, account_key, this.counterparty
    HAVING count(*) >= fan_k
)
SELECT detector, window_hours, fan_k, count(account_key) AS flagged,
    count(*) FILTER (is_laundering_account) AS tp, tp / nullif(flagged, 0) AS "precision",
    tp / (SELECT nullif(count(*), 0) FROM account_activity WHERE is_laundering_account) AS recall
FROM grid NATURAL LEFT JOIN (caught JOIN account_activity USING (account_key))
GROUP BY detector, window_hours, fan_k
