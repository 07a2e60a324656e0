-- Disability orders with each matching service category.
WITH o AS (SELECT DISTINCT * FROM benefit_orders WHERE benefit_line = 'disability'),
m AS (SELECT regexp_replace(source_key, '^\s+|\s+$', '', 'g') AS k, category FROM code_maps WHERE map_kind = 'item')
SELECT o.order_id, regexp_replace(o.period, '^\s+|\s+$', '', 'g') AS period, o.zone, o.subzone,
       regexp_replace(o.item_id, '^\s+|\s+$', '', 'g') AS item_id, m.category, o.qty
FROM o LEFT JOIN m ON m.k = regexp_replace(o.item_id, '^\s+|\s+$', '', 'g')
