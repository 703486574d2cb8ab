-- Points forfeited by zero pillars on scored rows (100 x the level's weight), their sum and den; distinct rows.
SELECT DISTINCT
    p.*,
    p.relex_score_missing + p.cqm_score_missing + p.pe_score_missing + p.aoc_score_missing + p.cost_score_missing
        AS missingscores,
    100 - (p.relex_score_missing + p.cqm_score_missing + p.pe_score_missing + p.aoc_score_missing + p.cost_score_missing)
        AS den
FROM (
    SELECT
        s.*,
        CAST(coalesce(CASE WHEN s.scoreflag = 'Score' AND s.relex_score = 0 THEN w.relexweight * 100 END, 0) AS INTEGER)
            AS relex_score_missing,
        CAST(coalesce(CASE WHEN s.scoreflag = 'Score' AND s.cqm_final = 0 THEN w.qmweight * 100 END, 0) AS INTEGER)
            AS cqm_score_missing,
        CAST(coalesce(CASE WHEN s.scoreflag = 'Score' AND s.pe_score = 0 THEN w.peweight * 100 END, 0) AS INTEGER)
            AS pe_score_missing,
        CAST(coalesce(CASE WHEN s.scoreflag = 'Score' AND s.aoc_score = 0 THEN w.aocweight * 100 END, 0) AS INTEGER)
            AS aoc_score_missing,
        CAST(coalesce(CASE WHEN s.scoreflag = 'Score' AND s.cost_score = 0 THEN w.costweight * 100 END, 0) AS INTEGER)
            AS cost_score_missing
    FROM score_eligibility AS s
    LEFT JOIN level_weights AS w ON w.level = s.level
) AS p
