SELECT providerid, rollup_category_key, count(*) AS row_count
FROM pillar_collapse
GROUP BY providerid, rollup_category_key
HAVING count(*) < 6
