-- Scored detail rows with a score, x 100.
SELECT providerid, rollup_category_key, rollup_category, payergroupnumber, compscore * 100 AS compscore
FROM composite_score_detail
WHERE scoreflag = 'Score' AND compscore IS NOT NULL
