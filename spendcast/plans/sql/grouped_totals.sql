-- Daily totals of current mapped outpatient lines at as-of 2026-09-15, null keys dropped.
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
  LEFT JOIN sm ON c.source_category || c.source_subcategory = sm.source_key)
SELECT process_date AS date, period, category, subcategory, zone, subzone,
       sum(coalesce(qty, 0)) AS qty, count(*) AS lines
FROM mapped
WHERE process_date IS NOT NULL AND period IS NOT NULL AND category IS NOT NULL
  AND subcategory IS NOT NULL AND zone IS NOT NULL AND subzone IS NOT NULL
GROUP BY ALL
