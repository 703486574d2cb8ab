SELECT 'physicians' AS stage, count(DISTINCT providerid) AS providers FROM physicians
UNION ALL SELECT 'roster_filtered', count(DISTINCT providerid) FROM roster_filtered
UNION ALL SELECT 'pillar_collapse', count(DISTINCT providerid) FROM pillar_collapse
UNION ALL SELECT 'category_composite_scores', count(DISTINCT providerid) FROM category_composite_scores WHERE scoreflag = 'Score'
UNION ALL SELECT 'provider_composite_scores', count(DISTINCT providerid) FROM provider_composite_scores
