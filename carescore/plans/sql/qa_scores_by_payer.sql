SELECT payergroupnumber, count(DISTINCT (providerid, rollup_category_key)) AS provider_categories
FROM provider_composite_scores
GROUP BY payergroupnumber
