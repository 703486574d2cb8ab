SELECT providerid, rollup_category_key, rollup_category, payergroupnumber, compscore * 100 AS compscore
FROM category_composite_scores
WHERE scoreflag = 'Score' AND compscore IS NOT NULL AND rollup_category <> 'OFFICE VISIT'
