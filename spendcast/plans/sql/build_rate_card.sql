-- The outpatient rate card from the wide unit values and long factors.
WITH uv_long AS (
  SELECT sheet, category, subcategory, zone, subzone, '202507' AS period, p_202507 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202508' AS period, p_202508 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202509' AS period, p_202509 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202510' AS period, p_202510 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202511' AS period, p_202511 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202512' AS period, p_202512 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202601' AS period, p_202601 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202602' AS period, p_202602 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202603' AS period, p_202603 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202604' AS period, p_202604 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202605' AS period, p_202605 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202606' AS period, p_202606 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202607' AS period, p_202607 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202608' AS period, p_202608 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202609' AS period, p_202609 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202610' AS period, p_202610 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202611' AS period, p_202611 AS value_text FROM rate_sheets_wide
  UNION ALL
  SELECT sheet, category, subcategory, zone, subzone, '202612' AS period, p_202612 AS value_text FROM rate_sheets_wide),
uv AS (SELECT category, subcategory, zone, subzone, period, (CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END) AS unit_value FROM uv_long WHERE sheet = 'unit_value'),
mult AS (SELECT category, zone, period, (CASE WHEN regexp_matches(replace(value_text, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(replace(value_text, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 1 END) AS multiplier FROM rate_factors WHERE kind = 'multiplier'),
conv AS (SELECT category, subcategory, zone, period, (CASE WHEN regexp_matches(replace(value_text, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(replace(value_text, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 1 END) AS conversion FROM rate_factors WHERE kind = 'conversion'),
card AS (
  SELECT uv.category, uv.subcategory, uv.zone, uv.subzone, uv.period, uv.unit_value, m.multiplier, c.conversion
  FROM uv LEFT JOIN mult m ON m.category = uv.category AND m.zone = uv.zone AND m.period = uv.period
  LEFT JOIN conv c ON c.category = uv.category AND c.subcategory = uv.subcategory AND c.zone = uv.zone AND c.period = uv.period)
SELECT * FROM card
