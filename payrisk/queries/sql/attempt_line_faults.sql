SELECT file_line, problem, attempt_id, typology, n_matches
FROM (
    SELECT *, unnest([
        if(n_matches = 0, 'no_payment', NULL),
        if(n_matches > 1, 'several_payments', NULL),
        if(is_laundering = 0, 'not_illicit', NULL),
        if(typology IN (SELECT typology FROM known_typologies), NULL, 'unknown_typology')
    ]) AS problem
    FROM (
        SELECT *, (SELECT count(*) FROM attempt_payments WHERE file_line = a.file_line) AS n_matches
        FROM stage_attempts a
    )
)
WHERE problem IS NOT NULL
