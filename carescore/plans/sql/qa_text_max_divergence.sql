-- Collapse groups whose text-order and numeric maxima differ, per text pillar ('' ignored).
SELECT providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber, pillar,
       CAST(text_max AS DOUBLE) AS text_max, numeric_max
FROM (
    SELECT providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber, 'relex_score' AS pillar,
           max(nullif(relex_score, '')) AS text_max, max(CAST(nullif(relex_score, '') AS DOUBLE)) AS numeric_max
    FROM pillar_lookup GROUP BY ALL
    UNION ALL
    SELECT providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber, 'pe_score',
           max(nullif(pe_score, '')), max(CAST(nullif(pe_score, '') AS DOUBLE))
    FROM pillar_lookup GROUP BY ALL
    UNION ALL
    SELECT providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber, 'cost_score',
           max(nullif(cost_score, '')), max(CAST(nullif(cost_score, '') AS DOUBLE))
    FROM pillar_lookup GROUP BY ALL
    UNION ALL
    SELECT providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber, 'cqm_final',
           max(nullif(cqm_final, '')), max(CAST(nullif(cqm_final, '') AS DOUBLE))
    FROM pillar_lookup GROUP BY ALL
) AS m
WHERE CAST(text_max AS DOUBLE) <> numeric_max
