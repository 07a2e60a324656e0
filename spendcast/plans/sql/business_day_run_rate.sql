-- Supplies amount per elapsed business day per origin and its month close.
WITH s AS (SELECT * EXCLUDE (period, creditor_id), regexp_replace(period, '^\s+|\s+$', '', 'g') AS period, regexp_replace(creditor_id, '^\s+|\s+$', '', 'g') AS creditor_id FROM (SELECT DISTINCT * FROM supply_auth)),
cls AS (SELECT *, CASE WHEN supply_type = 'SPECIAL MEDICATION' THEN 'Wholesale'
                       WHEN creditor_id IN ('318204', '552917', '610043', '774120', '905531', '129876', '443019', '867305') THEN 'Food'
                       ELSE 'Other' END AS supply_class FROM s),
cal AS (
  SELECT d AS date, bool_or(t = 'holiday') AS hol, bool_or(t = 'non-working') AS nw, bool_or(t = 'tourist') AS tour
  FROM (SELECT CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS d, lower(regexp_replace(day_type, '^\s+|\s+$', '', 'g')) AS t
        FROM special_days WHERE regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$'))
  WHERE d IS NOT NULL AND t IN ('holiday', 'non-working', 'tourist')
  GROUP BY d),
data AS (SELECT process_date AS date, origin, sum(coalesce(amount, 0)) AS amount, sum(coalesce(qty, 0)) AS qty FROM cls
         WHERE period = '202609' AND process_date IS NOT NULL AND origin IS NOT NULL GROUP BY ALL),
anch AS (SELECT coalesce(min(date), DATE '2026-09-15') AS a FROM data),
mdays AS (SELECT CAST(unnest(generate_series(date_trunc('month', a), last_day(a), INTERVAL 1 DAY)) AS DATE) AS date FROM anch),
cal_m AS (SELECT d.date, (isodow(d.date) <= 5 AND c.date IS NULL) AS biz FROM mdays d LEFT JOIN cal c ON c.date = d.date),
idx AS (SELECT date, biz, CAST(sum(CASE WHEN biz THEN 1 ELSE 0 END) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS no,
               CAST(sum(CASE WHEN biz THEN 1 ELSE 0 END) OVER () AS INTEGER) AS total,
               CAST(sum(CASE WHEN biz AND date >= DATE '2026-09-15' THEN 1 ELSE 0 END) OVER () AS INTEGER) AS from_t FROM cal_m),
fill AS (SELECT m.date, o.origin, 0.0 AS amount, 0.0 AS qty FROM mdays m CROSS JOIN (VALUES ('Outpatient'), ('Inpatient')) o(origin)
         WHERE m.date NOT IN (SELECT date FROM data)),
elapsed AS (SELECT CAST(coalesce(max(i.no), 0) AS INTEGER) AS e FROM (SELECT DISTINCT date FROM data) d JOIN idx i ON i.date = d.date AND i.biz),
orig AS (SELECT origin, CAST(sum(amount) AS DOUBLE) AS amount FROM (SELECT origin, amount FROM data UNION ALL SELECT origin, 0 FROM fill) GROUP BY origin),
rate AS (SELECT origin, amount, (SELECT e FROM elapsed) AS elapsed,
                CASE WHEN origin IN ('Outpatient', 'Inpatient') AND (SELECT e FROM elapsed) > 0 THEN amount / (SELECT e FROM elapsed) ELSE 0 END AS rate FROM orig),
sbud AS (SELECT row_no, regexp_replace(supply_class, '^\s+|\s+$', '', 'g') AS supply_class, regexp_replace(origin, '^\s+|\s+$', '', 'g') AS origin, regexp_replace(period, '^\s+|\s+$', '', 'g') AS period, (CASE WHEN regexp_matches(replace(value_text, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(replace(value_text, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END) AS budget
         FROM budget_sheet WHERE sheet = 'supplies'),
fbud AS (SELECT origin, row_no, supply_class, budget FROM sbud WHERE period = '202609' AND origin IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY origin ORDER BY row_no) = 1),
rows_ AS (SELECT date, origin, CAST(amount AS DOUBLE) AS amount, qty FROM data
          UNION ALL SELECT date, origin, amount, qty FROM fill),
r2 AS (SELECT r.*, CASE WHEN r.date >= DATE '2026-09-15' THEN coalesce(rt.rate, 0) ELSE 0 END AS forecast,
              (isodow(r.date) <= 5 AND c.date IS NULL) AS biz
       FROM rows_ r LEFT JOIN rate rt ON rt.origin = r.origin LEFT JOIN cal c ON c.date = r.date),
r3 AS (SELECT *, CASE WHEN biz THEN forecast ELSE 0 END AS eff FROM r2),
sd AS (SELECT r3.date, r3.origin, amount, qty, forecast,
              CASE WHEN date < DATE '2026-09-15' THEN sum(amount) OVER (PARTITION BY r3.origin ORDER BY date ROWS UNBOUNDED PRECEDING) END AS cum_actual,
              CASE WHEN date >= DATE '2026-09-15' THEN sum(amount) OVER (PARTITION BY r3.origin ORDER BY date ROWS UNBOUNDED PRECEDING)
                   + sum(eff) OVER (PARTITION BY r3.origin ORDER BY date ROWS UNBOUNDED PRECEDING) END AS cum_projected,
              fb.budget, sum(amount + eff) OVER (PARTITION BY r3.origin) AS month_close
       FROM r3 LEFT JOIN fbud fb ON fb.origin = r3.origin),
tot AS (SELECT supply_class, regexp_replace(origin, '^\s+|\s+$', '', 'g') AS origin, period, CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS amount, sum(coalesce(qty, 0)) AS qty FROM cls GROUP BY ALL),
closes AS (SELECT origin, max(month_close) AS mc FROM sd GROUP BY origin),
summ AS (SELECT 'supplies' AS line, b.supply_class, b.origin, b.period, b.budget, coalesce(t.amount, 0) AS amount, coalesce(t.qty, 0) AS qty,
                CASE WHEN b.period = '202609' THEN c.mc ELSE coalesce(t.amount, 0) END AS projected_amount
         FROM sbud b LEFT JOIN tot t ON t.supply_class = b.supply_class AND t.origin = b.origin AND t.period = b.period
         LEFT JOIN closes c ON c.origin = b.origin)
SELECT r.origin, r.amount, r.elapsed, r.rate, c.mc AS month_close FROM rate r JOIN closes c ON c.origin = r.origin
