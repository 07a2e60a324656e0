-- Current pharmacy and vaccine lines, each feed made current on its own.
WITH f0 AS (
  SELECT * EXCLUDE (mb) FROM (
    SELECT *, max(batch_date) OVER (PARTITION BY feed, line_id) AS mb
    FROM pharmacy_auth WHERE batch_date <= DATE '2026-09-15' AND feed IN ('pharmacy', 'vaccine'))
  WHERE batch_date = mb),
f AS (SELECT DISTINCT * FROM f0)
SELECT line_id, batch_date, process_date, regexp_replace(period, '^\s+|\s+$', '', 'g') AS period, feed,
       category, subcategory, zone, subzone, qty, amount
FROM f
