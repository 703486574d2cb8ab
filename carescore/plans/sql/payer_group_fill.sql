-- Each payer-less row once per payer group.
SELECT
    p.providerid, p.ismddo, p.rollup_category_key, p.rollup_category, p.level, g.payergroupnumber,
    p.aoc_score, p.relex_score, p.pe_score, p.cost_score, p.cqm_final
FROM payerless_rows AS p
CROSS JOIN (VALUES ('001'), ('003'), ('005'), ('524'), ('MLP'), ('UPG')) AS g(payergroupnumber)
