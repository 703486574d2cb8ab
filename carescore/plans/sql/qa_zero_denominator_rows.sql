SELECT providerid, ismddo, rollup_category_key, rollup_category, level, payergroupnumber, num, compscore
FROM category_composite_scores
WHERE scoreflag = 'Score' AND den = 0
