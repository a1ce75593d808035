SELECT detector, account_key, this.first_ts AS detect_ts, count(*) AS new_counterparties_window
FROM first_contacts this JOIN first_contacts other USING (detector, account_key)
WHERE date_diff('minute', other.first_ts, this.first_ts) BETWEEN 0 AND 60 * $graph_window_hours
GROUP BY detector, account_key, this.first_ts, this.counterparty
HAVING count(*) >= $fan_k
