-- Special-day calendar: one row per valid date with its three flags.
WITH cal AS (
  SELECT d AS date, bool_or(t = 'holiday') AS holiday, bool_or(t = 'non-working') AS non_working, bool_or(t = 'tourist') AS tourist
  FROM (SELECT CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS d,
               lower(regexp_replace(day_type, '^\s+|\s+$', '', 'g')) AS t
        FROM special_days
        WHERE regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$'))
  WHERE d IS NOT NULL AND t IN ('holiday', 'non-working', 'tourist')
  GROUP BY d)
SELECT date, holiday, non_working, tourist FROM cal
