SELECT count(*) AS row_count FROM provider_composite_scores
