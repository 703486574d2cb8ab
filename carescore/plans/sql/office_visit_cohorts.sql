-- Office-visit roster rows x reachable categories with cohort flags; distinct rows.
SELECT DISTINCT
    f.*,
    CASE WHEN f.bh_flag = 0 AND f.fm_flag = 0 AND f.peds_flag = 0 THEN 1 ELSE 0 END AS uncat_flag
FROM (
    SELECT
        o.providerid, o.visitcount, o.practicezip, ps.specialtyid, ru.rollup_category_key AS other_rollups,
        CASE WHEN ru.rollup_category_key = 515 THEN 1 ELSE 0 END AS bh_flag,
        CASE WHEN ru.rollup_category_key BETWEEN 486 AND 495 THEN 1 ELSE 0 END AS fm_flag,
        CASE WHEN ru.rollup_category_key BETWEEN 496 AND 504 THEN 1 ELSE 0 END AS peds_flag
    FROM office_visit_roster AS o
    LEFT JOIN provider_specialties AS ps ON ps.providerid = o.providerid
    LEFT JOIN specialty_rollups AS ru ON ru.specialtyid = ps.specialtyid
) AS f
