-- Pharmacy and vaccine money budget, actual amount and projected amount per budget row.
WITH f0 AS (
  SELECT * EXCLUDE (mb) FROM (
    SELECT *, max(batch_date) OVER (PARTITION BY feed, line_id) AS mb
    FROM pharmacy_auth WHERE batch_date <= DATE '2026-09-15' AND feed IN ('pharmacy', 'vaccine'))
  WHERE batch_date = mb),
f AS (SELECT * EXCLUDE (period), regexp_replace(period, '^\s+|\s+$', '', 'g') AS period FROM (SELECT DISTINCT * FROM f0)),
ph AS (SELECT * FROM f WHERE subcategory = 'Pharmacy'),
cal AS (
  SELECT d AS date, bool_or(t = 'holiday') AS hol, bool_or(t = 'non-working') AS nw, bool_or(t = 'tourist') AS tour
  FROM (SELECT CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS d, lower(regexp_replace(day_type, '^\s+|\s+$', '', 'g')) AS t
        FROM special_days WHERE regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$'))
  WHERE d IS NOT NULL AND t IN ('holiday', 'non-working', 'tourist')
  GROUP BY d),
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
act AS (SELECT category, subcategory, zone, subzone, period, CAST(sum(amount) AS DOUBLE) AS amount FROM f GROUP BY ALL),
r AS (
  SELECT b.category, b.subcategory, b.zone, b.subzone, b.period, (CASE WHEN regexp_matches(replace(b.value_text, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(replace(b.value_text, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END) AS budget, coalesce(a.amount, 0) AS amount
  FROM budget_sheet b
  LEFT JOIN act a ON a.category = b.category AND a.subcategory = b.subcategory AND a.zone = b.zone AND a.subzone = b.subzone AND a.period = b.period
  WHERE b.sheet = 'pharmacy_amount')
SELECT category, subcategory, zone, subzone, period, budget, amount,
       CASE WHEN subcategory = 'Pharmacy' AND period = '202609' THEN (SELECT projected_amount FROM pproj)
            WHEN period < '202609' THEN amount ELSE 0 END AS projected_amount
FROM r
