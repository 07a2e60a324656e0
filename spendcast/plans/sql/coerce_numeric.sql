-- Quantity budget figures typed with a decimal point; unreadable text is 0.
SELECT row_no, sheet, value_text,
       CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
            THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS budget
FROM budget_sheet WHERE sheet IN ('outpatient', 'pharmacy_qty')
