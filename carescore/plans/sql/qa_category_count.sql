SELECT count(DISTINCT rollup_category_key) AS categories FROM provider_composite_scores
