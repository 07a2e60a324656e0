-- Day-first date text parsed strictly; anything else is null.
SELECT date_text,
       CASE WHEN regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$')
            THEN CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END AS date
FROM special_days
