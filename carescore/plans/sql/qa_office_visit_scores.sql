SELECT * FROM provider_composite_scores WHERE rollup_category = 'OFFICE VISIT' AND compscore IS NOT NULL
