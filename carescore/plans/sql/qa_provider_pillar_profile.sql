-- Per provider, exact means of per-category pillar maxima (cost by text order of its digits).
SELECT
    providerid,
    CAST(sum(CAST(aoc AS DECIMAL(38, 6))) AS DOUBLE) / count(aoc) AS avgaoc,
    CAST(sum(CAST(relex AS DECIMAL(38, 6))) AS DOUBLE) / count(relex) AS avgrelex,
    CAST(sum(CAST(pe AS DECIMAL(38, 6))) AS DOUBLE) / count(pe) AS avgpe,
    CAST(sum(CAST(cost AS DECIMAL(38, 6))) AS DOUBLE) / count(cost) AS avgcost,
    CAST(sum(CAST(cqm AS DECIMAL(38, 6))) AS DOUBLE) / count(cqm) AS avgcqm
FROM (
    SELECT
        providerid, rollup_category_key,
        max(aoc_score) AS aoc, max(relex_score) AS relex, max(pe_score) AS pe,
        arg_max(CAST(cost_score AS INTEGER), CAST(CAST(cost_score AS INTEGER) AS VARCHAR)) AS cost,
        max(cqm_final) AS cqm
    FROM composite_score_detail
    WHERE scoreflag = 'Score' AND rollup_category_key <> '485'
    GROUP BY providerid, rollup_category_key
) AS per_category
GROUP BY providerid
