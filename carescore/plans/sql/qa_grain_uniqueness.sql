SELECT stage, rows, keys, rows - keys AS excess FROM (
    SELECT 'pillar_collapse' AS stage, count(*) AS rows,
           count(DISTINCT (providerid, rollup_category_key, payergroupnumber)) AS keys FROM pillar_collapse
    UNION ALL
    SELECT 'payer_complete', count(*), count(DISTINCT (providerid, rollup_category_key, payergroupnumber)) FROM payer_complete
    UNION ALL
    SELECT 'composite_score_detail', count(*), count(DISTINCT (providerid, rollup_category_key, payergroupnumber))
    FROM composite_score_detail
) AS s
