SELECT 'cutoff_curve' AS section, row_number() OVER (ORDER BY cutoff DESC) AS position,
    cutoff::VARCHAR AS item, tp::DOUBLE AS tp, recall
FROM cutoff_curve
UNION ALL
SELECT 'flag_performance', row_number() OVER (ORDER BY level, "precision" DESC NULLS LAST, flag_name),
    level || ':' || flag_name, tp, recall
FROM flag_performance
UNION ALL
SELECT 'typology_recall', row_number() OVER (ORDER BY typology = 'NOT CLASSIFIED', typology),
    typology, n_accounts_alerted, account_recall
FROM typology_recall
UNION ALL
SELECT 'baseline_comparison', row_number() OVER (ORDER BY alert_budget, ranker),
    alert_budget || ':' || ranker, tp, recall
FROM baseline_comparison
