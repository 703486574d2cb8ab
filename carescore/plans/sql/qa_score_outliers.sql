-- One row per scored category row and expectation it breaks.
SELECT c.check_name AS "check", s.providerid, s.ismddo, s.rollup_category_key, s.rollup_category, s.level,
       s.payergroupnumber, s.cost_score, s.den, s.compscore
FROM category_composite_scores AS s
JOIN (VALUES ('level4'), ('no_cost'), ('den_lt_90'), ('score_gt_090')) AS c(check_name)
    ON (c.check_name = 'level4' AND s.level = '4')
    OR (c.check_name = 'no_cost' AND s.cost_score = 0 AND s.level NOT IN ('3', ''))
    OR (c.check_name = 'den_lt_90' AND s.den < 90)
    OR (c.check_name = 'score_gt_090' AND s.compscore > 0.90)
WHERE s.scoreflag = 'Score'
