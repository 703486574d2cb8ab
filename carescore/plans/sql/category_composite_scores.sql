-- num: exact decimal weighted sum on scored rows; compscore = num / den, NULL when den is 0.
SELECT
    n.*,
    CASE WHEN n.den = 0 THEN NULL ELSE n.num / n.den END AS compscore
FROM (
    SELECT
        d.*,
        CASE WHEN d.scoreflag = 'Score' THEN CAST(
            CAST(d.relex_score AS DECIMAL(18, 6)) * w.relexweight
            + CAST(d.cqm_final AS DECIMAL(18, 6)) * w.qmweight
            + CAST(d.pe_score AS DECIMAL(18, 6)) * w.peweight
            + CAST(d.aoc_score AS DECIMAL(18, 6)) * w.aocweight
            + CAST(d.cost_score AS DECIMAL(18, 6)) * w.costweight
            AS DOUBLE) END AS num
    FROM missing_weight_denominator AS d
    LEFT JOIN level_weights AS w ON w.level = d.level
) AS n
