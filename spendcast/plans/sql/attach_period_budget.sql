-- Outpatient budget of period 202609 per subcategory, truncated.
SELECT subcategory,
       CAST(trunc(sum(CASE WHEN regexp_matches(value_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                           THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END)) AS BIGINT) AS budget
FROM budget_sheet
WHERE sheet = 'outpatient' AND regexp_replace(period, '^\s+|\s+$', '', 'g') = '202609' AND subcategory IS NOT NULL
GROUP BY subcategory
