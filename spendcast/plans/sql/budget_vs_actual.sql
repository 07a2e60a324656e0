-- Every outpatient budget row with the current actual at its key (2026-09-15).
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
act AS (SELECT category, subcategory, zone, subzone, period, sum(coalesce(qty, 0)) AS qty FROM mapped GROUP BY ALL)
SELECT b.row_no, b.category, b.subcategory, b.zone, b.subzone, b.period,
       CASE WHEN regexp_matches(b.value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
            THEN TRY_CAST(regexp_replace(b.value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS budget,
       CAST(trunc(coalesce(a.qty, 0)) AS BIGINT) AS actual
FROM budget_sheet b
LEFT JOIN act a ON a.category = b.category AND a.subcategory = b.subcategory AND a.zone = b.zone
               AND a.subzone = b.subzone AND a.period = b.period
WHERE b.sheet = 'outpatient'
