SELECT bh_flag, fm_flag, peds_flag, uncat_flag, count(*) AS providers
FROM provider_cohort_flags
GROUP BY bh_flag, fm_flag, peds_flag, uncat_flag
