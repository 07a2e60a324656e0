-- Rounded mean of the latest 6 and 12 existing periods per disability group, 202609 left out.
WITH o AS (SELECT DISTINCT * FROM benefit_orders WHERE benefit_line = 'disability'),
m AS (SELECT regexp_replace(source_key, '^\s+|\s+$', '', 'g') AS k, category FROM code_maps WHERE map_kind = 'item'),
mi AS (SELECT regexp_replace(o.period, '^\s+|\s+$', '', 'g') AS period, o.zone, o.subzone, m.category, o.qty FROM o LEFT JOIN m ON m.k = regexp_replace(o.item_id, '^\s+|\s+$', '', 'g')),
t AS (SELECT category, zone, subzone, period, sum(coalesce(qty, 0)) AS qty FROM mi
      WHERE category IS NOT NULL AND zone IS NOT NULL AND subzone IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY category, zone, subzone ORDER BY period DESC) AS rk FROM t WHERE period <> '202609'),
ns AS (SELECT * FROM (VALUES (6), (12)) v(n))
SELECT category, zone, subzone, CAST(n AS INTEGER) AS n, CAST(least(count(*), n) AS INTEGER) AS periods_used,
       CAST(round_even(avg(qty) FILTER (WHERE rk <= n), 0) AS BIGINT) AS mean_qty
FROM rk CROSS JOIN ns GROUP BY category, zone, subzone, n
