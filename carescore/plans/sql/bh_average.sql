SELECT providerid, avg(compscore) AS avgbhcompscore
FROM office_visit_candidates
WHERE bh_flag = 1
GROUP BY providerid
