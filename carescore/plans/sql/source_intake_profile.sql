-- Size, distinct rows, key nulls and distinct keys of each source.
SELECT 'physicians' AS source, (SELECT count(*) FROM physicians) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM physicians)) AS distinct_rows,
    (SELECT count(*) FROM physicians WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM physicians) AS distinct_keys
UNION ALL
SELECT 'provider_specialties' AS source, (SELECT count(*) FROM provider_specialties) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM provider_specialties)) AS distinct_rows,
    (SELECT count(*) FROM provider_specialties WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM provider_specialties) AS distinct_keys
UNION ALL
SELECT 'specialties' AS source, (SELECT count(*) FROM specialties) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM specialties)) AS distinct_rows,
    (SELECT count(*) FROM specialties WHERE specialtyid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT specialtyid) FROM specialties) AS distinct_keys
UNION ALL
SELECT 'specialty_rollups' AS source, (SELECT count(*) FROM specialty_rollups) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM specialty_rollups)) AS distinct_rows,
    (SELECT count(*) FROM specialty_rollups WHERE specialtyid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT specialtyid) FROM specialty_rollups) AS distinct_keys
UNION ALL
SELECT 'care_levels' AS source, (SELECT count(*) FROM care_levels) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM care_levels)) AS distinct_rows,
    (SELECT count(*) FROM care_levels WHERE rollup_category_key IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT rollup_category_key) FROM care_levels) AS distinct_keys
UNION ALL
SELECT 'cost_ntiles' AS source, (SELECT count(*) FROM cost_ntiles) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM cost_ntiles)) AS distinct_rows,
    (SELECT count(*) FROM cost_ntiles WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM cost_ntiles) AS distinct_keys
UNION ALL
SELECT 'aoc_scores' AS source, (SELECT count(*) FROM aoc_scores) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM aoc_scores)) AS distinct_rows,
    (SELECT count(*) FROM aoc_scores WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM aoc_scores) AS distinct_keys
UNION ALL
SELECT 'experience_ranks' AS source, (SELECT count(*) FROM experience_ranks) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM experience_ranks)) AS distinct_rows,
    (SELECT count(*) FROM experience_ranks WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM experience_ranks) AS distinct_keys
UNION ALL
SELECT 'patient_experience' AS source, (SELECT count(*) FROM patient_experience) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_experience)) AS distinct_rows,
    (SELECT count(*) FROM patient_experience WHERE _c0 IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT _c0) FROM patient_experience) AS distinct_keys
UNION ALL
SELECT 'quality_scores' AS source, (SELECT count(*) FROM quality_scores) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM quality_scores)) AS distinct_rows,
    (SELECT count(*) FROM quality_scores WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM quality_scores) AS distinct_keys
UNION ALL
SELECT 'office_visit_roster' AS source, (SELECT count(*) FROM office_visit_roster) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM office_visit_roster)) AS distinct_rows,
    (SELECT count(*) FROM office_visit_roster WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM office_visit_roster) AS distinct_keys
UNION ALL
SELECT 'quality_domain_details' AS source, (SELECT count(*) FROM quality_domain_details) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM quality_domain_details)) AS distinct_rows,
    (SELECT count(*) FROM quality_domain_details WHERE providerid IS NULL) AS key_null_rows,
    (SELECT count(DISTINCT providerid) FROM quality_domain_details) AS distinct_keys
