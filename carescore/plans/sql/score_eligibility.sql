SELECT
    *,
    CASE
        WHEN ismddo AND rollup_category = 'OFFICE VISIT' THEN 'Score'
        WHEN rollup_category = 'OFFICE VISIT' THEN 'No Score'
        WHEN ismddo AND level = '1' AND relex_score > 0 AND cqm_final > 0 AND pe_score > 0 AND cost_score > 0 THEN 'Score'
        WHEN ismddo AND level = '2' AND relex_score > 0 AND cqm_final > 0 AND cost_score > 0 THEN 'Score'
        WHEN ismddo AND level = '3' AND relex_score > 0 AND cqm_final > 0 THEN 'Score'
        WHEN level = '4' AND relex_score > 0 AND pe_score > 0 AND cost_score > 0 THEN 'Score'
        ELSE 'No Score'
    END AS scoreflag
FROM pillar_imputation
