-- Supplies lines classed as Wholesale, Food or Other.
WITH s AS (SELECT DISTINCT * FROM supply_auth)
SELECT line_id, process_date, regexp_replace(period, '^\s+|\s+$', '', 'g') AS period, supply_type, origin,
       regexp_replace(creditor_id, '^\s+|\s+$', '', 'g') AS creditor_id,
       CASE WHEN supply_type = 'SPECIAL MEDICATION' THEN 'Wholesale'
            WHEN regexp_replace(creditor_id, '^\s+|\s+$', '', 'g') IN ('318204', '552917', '610043', '774120', '905531', '129876', '443019', '867305') THEN 'Food'
            ELSE 'Other' END AS supply_class,
       qty, amount
FROM s
