-- Money budget figures typed with a decimal comma; unreadable text is 0.
SELECT row_no, sheet, value_text,
       CASE WHEN regexp_matches(replace(value_text, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
            THEN TRY_CAST(regexp_replace(replace(value_text, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS budget
FROM budget_sheet WHERE sheet IN ('pharmacy_amount', 'supplies', 'credit_notes')
