SELECT count(DISTINCT providerid) AS providers,
       count(DISTINCT (providerid, rollup_category_key, payergroupnumber)) AS keys
FROM composite_score_detail
WHERE scoreflag = 'Score' AND aoc_score <> 0
