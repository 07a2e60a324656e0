-- Business-day numbering of September 2026.
WITH cal AS (
  SELECT d AS date, bool_or(t = 'holiday') AS hol, bool_or(t = 'non-working') AS nw, bool_or(t = 'tourist') AS tour
  FROM (SELECT CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS d, lower(regexp_replace(day_type, '^\s+|\s+$', '', 'g')) AS t
        FROM special_days WHERE regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$'))
  WHERE d IS NOT NULL AND t IN ('holiday', 'non-working', 'tourist')
  GROUP BY d),
d AS (SELECT CAST(unnest(generate_series(DATE '2026-09-01', DATE '2026-09-30', INTERVAL 1 DAY)) AS DATE) AS date),
b AS (SELECT d.date, (isodow(d.date) <= 5 AND c.date IS NULL) AS is_business FROM d LEFT JOIN cal c ON c.date = d.date)
SELECT date, is_business,
       CAST(sum(CASE WHEN is_business THEN 1 ELSE 0 END) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS business_day_no,
       CAST(sum(CASE WHEN is_business THEN 1 ELSE 0 END) OVER () AS INTEGER) AS business_days_total,
       CAST(sum(CASE WHEN is_business AND date >= DATE '2026-09-15' THEN 1 ELSE 0 END) OVER () AS INTEGER) AS business_days_from_as_of
FROM b
