-- Category rows other than office visits, plus the office-visit rows; distinct.
SELECT * FROM category_composite_scores WHERE rollup_category <> 'OFFICE VISIT'
UNION
SELECT * FROM office_visit_rows
