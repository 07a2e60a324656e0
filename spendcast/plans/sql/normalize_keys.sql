-- Supplies creditor ids and periods with surrounding white space removed.
SELECT line_id, regexp_replace(creditor_id, '^\s+|\s+$', '', 'g') AS creditor_id,
       regexp_replace(period, '^\s+|\s+$', '', 'g') AS period
FROM supply_auth
