-- Rows with a specialty and a named category.
SELECT DISTINCT * FROM roster_care_levels WHERE specialtyid <> '' AND rollup_category <> ''
