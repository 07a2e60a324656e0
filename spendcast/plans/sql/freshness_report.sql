-- Last update of each process as dd/MM/yyyy HH:mm, or the raw text when it is not a timestamp.
SELECT process,
       CASE WHEN regexp_matches(last_update, '^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$')
                 AND try_strptime(substr(last_update, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN strftime(try_strptime(substr(last_update, 1, 16), '%Y-%m-%d %H:%M'), '%d/%m/%Y %H:%M')
            ELSE last_update END AS last_update
FROM process_control
