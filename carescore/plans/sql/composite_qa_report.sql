SELECT 'published_rows' AS metric, '' AS level, count(*) AS value FROM provider_composite_scores
UNION ALL SELECT 'published_providers', '', count(DISTINCT providerid) FROM provider_composite_scores
UNION ALL SELECT 'published_categories', '', count(DISTINCT rollup_category_key) FROM provider_composite_scores
UNION ALL SELECT 'office_visit_scores', '', count(*) FROM provider_composite_scores WHERE rollup_category = 'OFFICE VISIT'
UNION ALL SELECT 'scores_at_level', level, count(*) FROM composite_score_detail WHERE scoreflag = 'Score' GROUP BY level
