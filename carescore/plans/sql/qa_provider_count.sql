SELECT count(DISTINCT providerid) AS providers FROM provider_composite_scores
