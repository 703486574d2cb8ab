-- Weights per level of care: relex, CQM, PE, AOC, cost.
SELECT
    CAST(level AS VARCHAR) AS level,
    CAST(relexweight AS DECIMAL(3, 2)) AS relexweight,
    CAST(qmweight AS DECIMAL(3, 2)) AS qmweight,
    CAST(peweight AS DECIMAL(3, 2)) AS peweight,
    CAST(aocweight AS DECIMAL(3, 2)) AS aocweight,
    CAST(costweight AS DECIMAL(3, 2)) AS costweight
FROM (VALUES
    (1, 0.20, 0.35, 0.15, 0.10, 0.20),
    (2, 0.35, 0.30, 0.05, 0.10, 0.20),
    (3, 0.45, 0.45, 0.00, 0.10, 0.00),
    (4, 0.60, 0.00, 0.25, 0.00, 0.15)
) AS w(level, relexweight, qmweight, peweight, aocweight, costweight)
