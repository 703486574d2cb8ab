SELECT 'aoc' AS pillar, * FROM qa_aoc_coverage
UNION ALL SELECT 'relex', * FROM qa_relex_coverage
UNION ALL SELECT 'pe', * FROM qa_pe_coverage
UNION ALL
SELECT 'cost', count(DISTINCT providerid), count(DISTINCT (providerid, rollup_category_key, payergroupnumber))
FROM composite_score_detail
WHERE scoreflag = 'Score' AND cost_score <> 0
