-- The outpatient extract renamed into the fact schema.
SELECT process_date AS date, regexp_replace(period, '^\s+|\s+$', '', 'g') AS period,
       source_category, source_subcategory, zone, subzone, qty
FROM outpatient_auth
