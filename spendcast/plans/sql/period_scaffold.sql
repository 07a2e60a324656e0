-- Budgeted outpatient keys for every month start of 2026.
WITH k AS (SELECT DISTINCT category, subcategory, zone, subzone FROM budget_sheet WHERE sheet = 'outpatient')
SELECT k.*, CAST(m AS DATE) AS month_start FROM k, unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS g(m)
