-- Six synthetic office-visit detail rows per provider score.
SELECT
    s.providerid, s.ismddo,
    '485' AS rollup_category_key, 'OFFICE VISIT' AS rollup_category, '' AS level, g.payergroupnumber,
    0.0::DOUBLE AS aoc_score, 0.0::DOUBLE AS relex_score, 0.0::DOUBLE AS pe_score,
    0.0::DOUBLE AS cost_score, 0.0::DOUBLE AS cqm_final,
    'Score' AS scoreflag,
    0 AS relex_score_missing, 0 AS cqm_score_missing, 0 AS pe_score_missing, 0 AS aoc_score_missing,
    0 AS cost_score_missing, 0 AS missingscores, 0 AS den,
    0.0::DOUBLE AS num,
    s.officevisitscore AS compscore
FROM office_visit_scores AS s
CROSS JOIN (VALUES ('001'), ('003'), ('005'), ('524'), ('MLP'), ('UPG')) AS g(payergroupnumber)
