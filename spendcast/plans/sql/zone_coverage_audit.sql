-- Zones with activity but no budget, for outpatient and pharmacy (as-of 2026-09-15).
WITH cur0 AS (
  SELECT * EXCLUDE (mb) FROM (
    SELECT *, max(batch_date) OVER (PARTITION BY line_id) AS mb
    FROM outpatient_auth WHERE batch_date <= DATE '2026-09-15')
  WHERE batch_date = mb),
cur AS (SELECT DISTINCT * FROM cur0),
cm AS (SELECT source_key, category, subcategory FROM code_maps WHERE map_kind = 'category'
       QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY row_no DESC) = 1),
sm AS (SELECT source_key, subcategory FROM code_maps WHERE map_kind = 'subcategory'
       QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY row_no DESC) = 1),
mapped AS (
  SELECT c.line_id, c.batch_date, c.process_date, regexp_replace(c.period, '^\s+|\s+$', '', 'g') AS period,
         cm.category, coalesce(sm.subcategory, cm.subcategory) AS subcategory, c.zone, c.subzone, c.qty
  FROM cur c JOIN cm ON c.source_category = cm.source_key
  LEFT JOIN sm ON c.source_category || c.source_subcategory = sm.source_key),
f0 AS (
  SELECT * EXCLUDE (mb) FROM (
    SELECT *, max(batch_date) OVER (PARTITION BY feed, line_id) AS mb
    FROM pharmacy_auth WHERE batch_date <= DATE '2026-09-15' AND feed IN ('pharmacy', 'vaccine'))
  WHERE batch_date = mb),
f AS (SELECT * EXCLUDE (period), regexp_replace(period, '^\s+|\s+$', '', 'g') AS period FROM (SELECT DISTINCT * FROM f0))
SELECT 'outpatient' AS line, zone, subzone, sum(coalesce(qty, 0)) AS qty FROM mapped m
WHERE zone IS NOT NULL AND subzone IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM budget_sheet b WHERE b.sheet = 'outpatient' AND b.zone = m.zone AND b.subzone = m.subzone)
GROUP BY zone, subzone
UNION ALL
SELECT 'pharmacy', zone, subzone, sum(coalesce(qty, 0)) FROM f x
WHERE zone IS NOT NULL AND subzone IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM budget_sheet b WHERE b.sheet = 'pharmacy_qty' AND b.zone = x.zone AND b.subzone = x.subzone)
GROUP BY zone, subzone
