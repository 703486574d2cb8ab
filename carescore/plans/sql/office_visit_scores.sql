-- First non-NULL cohort mean in the order FM, BH, PEDS, UNCAT, per candidate (provider, ismddo).
SELECT
    c.providerid, c.ismddo, fm.avgtop4fm, bh.avgbhcompscore, pd.avgtop4ped, un.avgtop5uncat,
    coalesce(fm.avgtop4fm, bh.avgbhcompscore, pd.avgtop4ped, un.avgtop5uncat) AS officevisitscore,
    '' AS payergroupnumber
FROM (SELECT DISTINCT providerid, ismddo FROM office_visit_candidates) AS c
LEFT JOIN fm_best4_average AS fm ON fm.providerid = c.providerid
LEFT JOIN bh_average AS bh ON bh.providerid = c.providerid
LEFT JOIN peds_best4_average AS pd ON pd.providerid = c.providerid
LEFT JOIN uncat_best5_average AS un ON un.providerid = c.providerid
