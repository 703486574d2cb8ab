-- Every scored category row with the provider's cohort flags.
SELECT c.*, f.bh_flag, f.fm_flag, f.peds_flag, f.uncat_flag
FROM category_composite_scores AS c
LEFT JOIN provider_cohort_flags AS f ON f.providerid = c.providerid
WHERE c.scoreflag = 'Score'
