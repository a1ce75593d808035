-- The typologies an attempt may have, with the signals built to catch each.
FROM (VALUES
    ('FAN-OUT', ['fan_out']), ('FAN-IN', ['fan_in']), ('GATHER-SCATTER', ['gather_scatter']),
    ('SCATTER-GATHER', ['scatter_gather']), ('CYCLE', ['cycle_2', 'cycle_3']),
    ('STACK', NULL), ('BIPARTITE', NULL), ('RANDOM', NULL)
) known(typology, detectors)
