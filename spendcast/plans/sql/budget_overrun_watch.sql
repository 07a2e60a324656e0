-- Projected month close against the period budget per daily-projected series (as-of 2026-09-15).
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
  SELECT d AS date, bool_or(t = 'holiday') AS hol, bool_or(t = 'non-working') AS nw, bool_or(t = 'tourist') AS tour
  FROM (SELECT CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS d, lower(regexp_replace(day_type, '^\s+|\s+$', '', 'g')) AS t
        FROM special_days WHERE regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$'))
  WHERE d IS NOT NULL AND t IN ('holiday', 'non-working', 'tourist')
  GROUP BY d),
daily AS (
  SELECT process_date AS date, category, subcategory, sum(coalesce(qty, 0)) AS qty FROM mapped
  WHERE process_date IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL GROUP BY ALL),
hist AS (SELECT * FROM daily WHERE date >= DATE '2026-08-16'),
prof AS (
  SELECT category, subcategory, isodow(date) - 1 AS wd, round_even(avg(qty), 0) AS m FROM hist
  WHERE date < DATE '2026-09-15' AND date NOT IN (SELECT date FROM cal) GROUP BY ALL),
anchor AS (SELECT max(date) AS a FROM hist),
days AS (SELECT CAST(unnest(generate_series(date_trunc('month', a), last_day(a), INTERVAL 1 DAY)) AS DATE) AS date FROM anchor),
series AS (SELECT DISTINCT category, subcategory FROM hist),
spine AS (
  SELECT d.date, s.category, s.subcategory, coalesce(h.qty, 0) AS actual, p.m AS mean_qty
  FROM days d CROSS JOIN series s
  LEFT JOIN hist h ON h.date = d.date AND h.category = s.category AND h.subcategory = s.subcategory
  LEFT JOIN prof p ON p.category = s.category AND p.subcategory = s.subcategory AND p.wd = isodow(d.date) - 1),
fc AS (SELECT sp.*, coalesce(c.hol, false) AS hol, coalesce(c.nw, false) AS nw, coalesce(c.tour, false) AS tour
       FROM spine sp LEFT JOIN cal c ON c.date = sp.date),
a1 AS (SELECT *, CASE WHEN hol THEN round_even(mean_qty * 0.10::DOUBLE, 0) ELSE mean_qty END AS x1 FROM fc),
a2 AS (SELECT *, CASE WHEN nw THEN round_even(x1 * 0.50::DOUBLE, 0) ELSE x1 END AS x2 FROM a1),
a3 AS (SELECT *, CASE WHEN tour THEN round_even(x2 * 0.25::DOUBLE, 0) ELSE x2 END AS x3 FROM a2),
bud AS (
  SELECT subcategory, CAST(trunc(sum((CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END))) AS BIGINT) AS budget FROM budget_sheet
  WHERE sheet = 'outpatient' AND regexp_replace(period, '^\s+|\s+$', '', 'g') = '202609' AND subcategory IS NOT NULL GROUP BY 1),
base AS (
  SELECT a3.date, a3.category, a3.subcategory, CAST(trunc(actual) AS BIGINT) AS actual,
         CAST(coalesce(x3, 0) AS BIGINT) AS forecast, b.budget
  FROM a3 LEFT JOIN bud b ON b.subcategory = a3.subcategory),
w AS (
  SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY category, date) AS pos,
         sum(actual) OVER (PARTITION BY subcategory ORDER BY category, date ROWS UNBOUNDED PRECEDING) AS c,
         sum(forecast) OVER (PARTITION BY subcategory ORDER BY category, date ROWS UNBOUNDED PRECEDING) AS rf
  FROM base),
w2 AS (SELECT *, max(CASE WHEN actual > 0 THEN pos END) OVER (PARTITION BY subcategory) AS l FROM w),
w3 AS (
  SELECT *, max(CASE WHEN pos = l THEN c END) OVER (PARTITION BY subcategory) AS cl,
         sum(CASE WHEN pos > l THEN forecast ELSE 0 END)
           OVER (PARTITION BY subcategory ORDER BY category, date ROWS UNBOUNDED PRECEDING) AS al
  FROM w2),
od AS (
  SELECT date, category, subcategory, actual, forecast,
         CAST(CASE WHEN date < DATE '2026-09-15' THEN c ELSE 0 END AS BIGINT) AS cum_actual,
         CAST(CASE WHEN date >= DATE '2026-09-15' THEN (CASE WHEN l IS NULL THEN rf WHEN actual > 0 THEN c ELSE cl + al END) ELSE 0 END AS BIGINT) AS cum_projected,
         CAST(CASE WHEN l IS NULL THEN rf WHEN actual > 0 THEN c ELSE cl + al END AS BIGINT) AS projected,
         budget
  FROM w3),
f0 AS (
  SELECT * EXCLUDE (mb) FROM (
    SELECT *, max(batch_date) OVER (PARTITION BY feed, line_id) AS mb
    FROM pharmacy_auth WHERE batch_date <= DATE '2026-09-15' AND feed IN ('pharmacy', 'vaccine'))
  WHERE batch_date = mb),
f AS (SELECT * EXCLUDE (period), regexp_replace(period, '^\s+|\s+$', '', 'g') AS period FROM (SELECT DISTINCT * FROM f0)),
ph AS (SELECT * FROM f WHERE subcategory = 'Pharmacy'),

pdaily AS (SELECT process_date AS date, sum(coalesce(qty, 0)) AS qty FROM ph WHERE process_date < DATE '2026-09-15' GROUP BY 1),
pprof AS (SELECT isodow(date) - 1 AS wd, round_even(avg(qty), 0) AS m FROM pdaily
          WHERE date >= DATE '2026-08-16' AND date NOT IN (SELECT date FROM cal) GROUP BY 1),
panchor AS (SELECT max(date) AS a FROM pdaily),
pdays AS (SELECT CAST(unnest(generate_series(date_trunc('month', a), last_day(a), INTERVAL 1 DAY)) AS DATE) AS date FROM panchor),
pbase AS (SELECT d.date, CAST(trunc(coalesce(x.qty, 0)) AS BIGINT) AS actual, p.m AS mean_qty,
                 coalesce(c.hol, false) AS hol, coalesce(c.nw, false) AS nw, coalesce(c.tour, false) AS tour
          FROM pdays d LEFT JOIN pdaily x ON x.date = d.date LEFT JOIN pprof p ON p.wd = isodow(d.date) - 1
          LEFT JOIN cal c ON c.date = d.date),
q1 AS (SELECT *, CASE WHEN hol THEN round_even(mean_qty * 0.10::DOUBLE, 0) ELSE mean_qty END AS x1 FROM pbase),
q2 AS (SELECT *, CASE WHEN nw THEN round_even(x1 * 0.50::DOUBLE, 0) ELSE x1 END AS x2 FROM q1),
q3 AS (SELECT *, CASE WHEN tour THEN round_even(x2 * 0.25::DOUBLE, 0) ELSE x2 END AS x3 FROM q2),
pbud AS (SELECT CAST(trunc(coalesce(sum((CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END)), 0)) AS BIGINT) AS budget FROM budget_sheet
         WHERE sheet = 'pharmacy_qty' AND subcategory = 'Pharmacy' AND regexp_replace(period, '^\s+|\s+$', '', 'g') = '202609'),
pd AS (
  SELECT date, 'Pharmacy' AS category, 'Pharmacy' AS subcategory, actual, CAST(coalesce(x3, 0) AS BIGINT) AS forecast,
         sum(actual) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS ra,
         sum(CASE WHEN date < DATE '2026-09-15' THEN actual ELSE CAST(coalesce(x3, 0) AS BIGINT) END) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS proj,
         (SELECT budget FROM pbud) AS budget
  FROM q3),
pdaily_report AS (
  SELECT date, category, subcategory, actual, forecast,
         CAST(CASE WHEN date < DATE '2026-09-15' THEN ra ELSE 0 END AS BIGINT) AS cum_actual,
         CAST(CASE WHEN date >= DATE '2026-09-15' THEN proj ELSE 0 END AS BIGINT) AS cum_projected, budget, proj
  FROM pd),
pclose AS (SELECT coalesce((SELECT arg_max(cum_projected, date) FROM pdaily_report), 0) AS total,
                  coalesce((SELECT max(cum_actual) FROM pdaily_report WHERE date = DATE '2026-09-14'), 0) AS ay),
pdays_p AS (SELECT process_date, sum(coalesce(qty, 0)) AS qty, sum(coalesce(amount, 0)) AS amount FROM ph
            WHERE period = '202609' AND process_date < DATE '2026-09-15' GROUP BY 1),
ucost AS (SELECT CASE WHEN sum(qty) > 0 THEN coalesce(avg(CASE WHEN qty <> 0 THEN CAST(amount AS DOUBLE) / qty END), 0) ELSE 0 END AS unit_cost FROM pdays_p),
pamt AS (
  SELECT coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM pdays_p), 0) AS amount_so_far,
         CAST(greatest((SELECT total FROM pclose) - (SELECT ay FROM pclose), 0) AS BIGINT) AS to_come),
pproj AS (SELECT amount_so_far, to_come, round_even((SELECT unit_cost FROM ucost) * to_come + amount_so_far, 2) AS projected_amount FROM pamt),
oc AS (SELECT subcategory, arg_max(cum_projected, struct_pack(a := category, b := date)) AS close, max(budget) AS budget
       FROM od GROUP BY subcategory),
pc AS (SELECT 'Pharmacy' AS subcategory, arg_max(cum_projected, date) AS close, max(budget) AS budget FROM pdaily_report),
u AS (SELECT 'outpatient' AS line, * FROM oc UNION ALL SELECT 'pharmacy', * FROM pc)
SELECT line, subcategory, CAST(close AS BIGINT) AS close, CAST(budget AS BIGINT) AS budget,
       CAST(close - budget AS BIGINT) AS overrun,
       CASE WHEN budget > 0 THEN round(close / budget, 4) END AS close_to_budget,
       coalesce(budget > 0 AND close / budget > 1.05, false) AS over_budget
FROM u
