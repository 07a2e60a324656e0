-- Usage rate times mean readable stock per key and period.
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
st AS (SELECT zone, subzone, period, avg((CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE NULL END)) AS stock FROM rate_factors WHERE kind = 'stock' GROUP BY ALL)
SELECT u.category, u.subcategory, u.zone, u.subzone, u.period, (CASE WHEN regexp_matches(u.value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(u.value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END) AS usage_rate, s.stock,
       (CASE WHEN regexp_matches(u.value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(u.value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END) * s.stock AS expected
FROM uv_long u LEFT JOIN st s ON s.zone = u.zone AND s.subzone = u.subzone AND s.period = u.period
WHERE u.sheet = 'usage_rate'
