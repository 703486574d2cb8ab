SELECT
    count(DISTINCT p.providerid) AS roster_providers,
    count(DISTINCT k.providerid) AS kept_providers,
    count(DISTINCT p.providerid) - count(DISTINCT k.providerid) AS dropped_providers
FROM physicians AS p
LEFT JOIN (SELECT DISTINCT providerid FROM roster_filtered) AS k ON k.providerid = p.providerid
