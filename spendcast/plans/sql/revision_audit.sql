-- Lines delivered in more than one batch with first and latest quantities.
WITH d AS (SELECT DISTINCT * FROM outpatient_auth),
pb AS (SELECT line_id, batch_date, CASE WHEN count(*) = 1 THEN max(qty) ELSE sum(coalesce(qty, 0)) END AS qty FROM d GROUP BY ALL),
l AS (SELECT line_id, count(*) AS batches, min(batch_date) AS first_batch, max(batch_date) AS last_batch
      FROM pb GROUP BY line_id)
SELECT l.line_id, batches, first_batch, last_batch, a.qty AS first_qty, z.qty AS last_qty, a.qty IS DISTINCT FROM z.qty AS changed
FROM l JOIN pb a ON a.line_id = l.line_id AND a.batch_date = first_batch
       JOIN pb z ON z.line_id = l.line_id AND z.batch_date = last_batch
WHERE batches > 1
