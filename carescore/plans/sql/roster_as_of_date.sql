-- The roster from the specialties and care levels in force on 2023-07-01, by looking up every date.
SELECT DISTINCT
    p.providerid,
    p.ismddo,
    CAST(ps.specialtyid AS VARCHAR) AS specialtyid,
    COALESCE(s.specialtycode, '') AS specialtycode,
    r.rollup_category,
    CAST(r.rollup_category_key AS VARCHAR) AS rollup_category_key,
    CASE
        WHEN NOT p.ismddo AND r.rollup_category_key IN (461, 485, 304, 266, 99, 102, 148, 166) THEN '4'
        ELSE COALESCE(CAST((
            SELECT max(c.level) FROM care_levels AS c
            WHERE c.rollup_category_key = r.rollup_category_key AND c.effective_date = (
                SELECT max(d.effective_date) FROM care_levels AS d
                WHERE d.rollup_category_key = r.rollup_category_key AND d.effective_date <= DATE '2023-07-01'
            )
        ) AS VARCHAR), '')
    END AS level
FROM physicians AS p
JOIN provider_specialties AS ps ON ps.providerid = p.providerid AND ps.effective_date <= DATE '2023-07-01'
JOIN specialty_rollups AS r ON r.specialtyid = ps.specialtyid AND r.rollup_category <> ''
LEFT JOIN specialties AS s ON s.specialtyid = ps.specialtyid
