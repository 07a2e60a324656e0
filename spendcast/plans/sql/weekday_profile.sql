-- Rounded weekday mean per series over the 30 days before 2026-09-15, special days left out.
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
cal AS (
  SELECT d AS date, bool_or(t = 'holiday') AS holiday, bool_or(t = 'non-working') AS non_working, bool_or(t = 'tourist') AS tourist
  FROM (SELECT CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS d,
               lower(regexp_replace(day_type, '^\s+|\s+$', '', 'g')) AS t
        FROM special_days
        WHERE regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$'))
  WHERE d IS NOT NULL AND t IN ('holiday', 'non-working', 'tourist')
  GROUP BY d),
daily AS (
  SELECT process_date AS date, category, subcategory, sum(coalesce(qty, 0)) AS qty FROM mapped
  WHERE process_date IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL
  GROUP BY ALL)
SELECT category, subcategory, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(round_even(avg(qty), 0) AS BIGINT) AS mean_qty
FROM daily
WHERE date >= DATE '2026-08-16' AND date < DATE '2026-09-15' AND date NOT IN (SELECT date FROM cal)
GROUP BY ALL
