-- Rows, late rows (a week or more), oldest date and null dates per source and extract day.
SELECT 'outpatient' AS source, batch_date, count(*) AS rows,
       count(*) FILTER (WHERE process_date <= batch_date - INTERVAL 7 DAY) AS late_rows,
       min(process_date) AS oldest_date, count(*) FILTER (WHERE process_date IS NULL) AS null_dates
FROM outpatient_auth GROUP BY batch_date
UNION ALL
SELECT 'pharmacy', batch_date, count(*), count(*) FILTER (WHERE process_date <= batch_date - INTERVAL 7 DAY),
       min(process_date), count(*) FILTER (WHERE process_date IS NULL)
FROM pharmacy_auth GROUP BY batch_date
