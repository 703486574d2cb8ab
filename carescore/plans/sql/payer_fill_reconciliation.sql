SELECT
    (SELECT count(*) FROM pillar_collapse) AS rows_before,
    (SELECT count(DISTINCT (providerid, rollup_category_key, payergroupnumber)) FROM pillar_collapse) AS keys_before,
    (SELECT count(*) FROM payerless_rows) AS payerless,
    (SELECT count(*) FROM payer_complete) AS rows_after,
    (SELECT count(DISTINCT (providerid, rollup_category_key, payergroupnumber)) FROM payer_complete) AS keys_after
