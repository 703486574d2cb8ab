SELECT
    providerid, rollup_category_key, payergroupnumber,
    count(*) AS rows,
    count(DISTINCT ismddo) + max(CASE WHEN ismddo IS NULL THEN 1 ELSE 0 END) AS ismddo_values,
    count(DISTINCT compscore) AS scores
FROM composite_score_detail
GROUP BY providerid, rollup_category_key, payergroupnumber
HAVING count(*) >= 2
