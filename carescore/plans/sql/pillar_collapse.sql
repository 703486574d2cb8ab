-- Specialty removed from the grain; text pillars maximised in text order.
SELECT
    providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber,
    max(aoc_score) AS aoc_score,
    max(relex_score) AS relex_score,
    max(pe_score) AS pe_score,
    max(cost_score) AS cost_score,
    max(cqm_final) AS cqm_final
FROM pillar_lookup
GROUP BY providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber
