-- Filled rows, then rows that had a payer group; not deduplicated across the two.
(SELECT DISTINCT * FROM payer_group_fill)
UNION ALL
(SELECT DISTINCT * FROM pillar_collapse WHERE payergroupnumber <> '')
