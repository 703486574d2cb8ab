SELECT
    providerid,
    max(bh_flag) AS bh_flag, max(fm_flag) AS fm_flag, max(peds_flag) AS peds_flag, max(uncat_flag) AS uncat_flag
FROM office_visit_cohorts
GROUP BY providerid
