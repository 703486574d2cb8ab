-- Physicians x specialties x categories x levels, as text with '' for misses; a bag.
SELECT
    phy.providerid,
    phy.ismddo,
    coalesce(CAST(ps.specialtyid AS VARCHAR), '') AS specialtyid,
    coalesce(CAST(sp.specialtycode AS VARCHAR), '') AS specialtycode,
    coalesce(CAST(ru.rollup_category AS VARCHAR), '') AS rollup_category,
    coalesce(CAST(ru.rollup_category_key AS VARCHAR), '') AS rollup_category_key,
    coalesce(CAST(cl.level AS VARCHAR), '') AS level
FROM physicians AS phy
LEFT JOIN provider_specialties AS ps ON ps.providerid = phy.providerid
LEFT JOIN specialties AS sp ON sp.specialtyid = ps.specialtyid
LEFT JOIN specialty_rollups AS ru ON ru.specialtyid = ps.specialtyid
LEFT JOIN care_levels AS cl ON cl.rollup_category_key = ru.rollup_category_key
