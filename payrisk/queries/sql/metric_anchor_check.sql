SELECT alert_budget::BIGINT AS alert_budget, expected_tp::BIGINT AS expected_tp,
    model_tp::BIGINT AS observed_tp,
    CASE model_tp = expected_tp WHEN true THEN 'ok' WHEN false THEN 'differs' ELSE 'missing' END
        AS status
FROM (VALUES (100, 41), (2147, 270)) anchors(alert_budget, expected_tp)
LEFT JOIN baseline_margin USING (alert_budget)
