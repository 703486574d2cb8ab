SELECT count(DISTINCT (providerid, payergroupnumber)) AS provider_payers
FROM composite_score_detail
WHERE scoreflag = 'Score' AND cost_score <> 0
