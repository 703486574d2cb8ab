-- Right-closed bands; every band listed, zero allowed.
SELECT b.band, count(p.compscore) AS rows
FROM (VALUES ('le50', -1e308, 50), ('50_60', 50, 60), ('60_70', 60, 70), ('70_80', 70, 80), ('80_90', 80, 90), ('gt90', 90, 1e308))
    AS b(band, low, high)
LEFT JOIN provider_composite_scores AS p
    ON (p.compscore > b.low OR b.band = 'le50') AND (p.compscore <= b.high OR b.band = 'gt90')
GROUP BY b.band
