-- Rates per allocation key with the previous month's conversion.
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
closes AS (SELECT subcategory, arg_max(cum_projected, struct_pack(a := category, b := date)) AS total FROM od GROUP BY subcategory),
act AS (SELECT category, subcategory, zone, subzone, period, sum(coalesce(qty, 0)) AS qty FROM mapped GROUP BY ALL),
brows AS (SELECT row_no, category, subcategory, zone, subzone, period, (CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END) AS budget FROM budget_sheet WHERE sheet = 'outpatient'),
z AS (SELECT category, subcategory, zone, subzone, sum(coalesce(qty, 0)) AS qty FROM mapped
      WHERE period < '202609' AND zone IS NOT NULL AND subzone IS NOT NULL AND period IS NOT NULL
        AND category IS NOT NULL AND subcategory IS NOT NULL GROUP BY ALL),
sh AS (SELECT category, subcategory, zone, subzone, qty / nullif(sum(qty) OVER (PARTITION BY subcategory), 0) AS share FROM z),
arows AS (
  SELECT b.*, CAST(trunc(coalesce(a.qty, 0)) AS BIGINT) AS actual, coalesce(sh.share, 0) AS share, coalesce(c.total, 0) AS total
  FROM brows b
  LEFT JOIN act a ON a.category = b.category AND a.subcategory = b.subcategory AND a.zone = b.zone AND a.subzone = b.subzone AND a.period = b.period
  LEFT JOIN sh ON sh.category = b.category AND sh.subcategory = b.subcategory AND sh.zone = b.zone AND sh.subzone = b.subzone
  LEFT JOIN closes c ON c.subcategory = b.subcategory),
aproj AS (SELECT *, CASE WHEN period = '202609' THEN CAST(round_even(total * share, 0) AS BIGINT) ELSE actual END AS projected FROM arows),
alloc AS (
  SELECT category, subcategory, zone, subzone, period, sum(budget) AS budget, CAST(sum(actual) AS BIGINT) AS actual,
         CAST(sum(projected) AS BIGINT) AS projected
  FROM aproj GROUP BY ALL),
uv_long AS (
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
  LEFT JOIN conv c ON c.category = uv.category AND c.subcategory = uv.subcategory AND c.zone = uv.zone AND c.period = uv.period),
lag AS (
  SELECT a.category, a.subcategory, a.zone, a.subzone, a.period, h.unit_value, h.multiplier,
         coalesce(pv.conversion, h.conversion) AS conversion
  FROM alloc a
  LEFT JOIN card h ON h.category = a.category AND h.subcategory = a.subcategory AND h.zone = a.zone AND h.subzone = a.subzone AND h.period = a.period
  LEFT JOIN card pv ON pv.category = a.category AND pv.subcategory = a.subcategory AND pv.zone = a.zone AND pv.subzone = a.subzone
                    AND pv.period = strftime(try_strptime(a.period, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')),
var AS (
  SELECT a.*, l.unit_value, l.multiplier, l.conversion,
         coalesce(l.conversion * l.unit_value * (a.projected - a.budget), 0) AS gt,
         (a.period < '202609' OR a.period = '202609') AS shown
  FROM alloc a LEFT JOIN lag l ON l.category = a.category AND l.subcategory = a.subcategory AND l.zone = a.zone
                               AND l.subzone = a.subzone AND l.period = a.period)
SELECT * FROM lag
