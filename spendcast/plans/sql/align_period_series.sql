-- All four inpatient series side by side per period.
WITH a AS (SELECT period, bed_days, admissions FROM inpatient_monthly WHERE series = 'stays_actual'),
b AS (SELECT period, expected_bed_days, expected_admissions FROM inpatient_monthly WHERE series = 'stays_target'),
c AS (SELECT period, events, valued_amount FROM inpatient_monthly WHERE series = 'surgeries_actual'),
d AS (SELECT period, expected_events, budget_amount FROM inpatient_monthly WHERE series = 'surgeries_target'),
ab AS (SELECT coalesce(a.period, b.period) AS period, bed_days, admissions, expected_bed_days, expected_admissions
       FROM a FULL JOIN b ON a.period = b.period),
abc AS (SELECT coalesce(ab.period, c.period) AS period, bed_days, admissions, expected_bed_days, expected_admissions, events, valued_amount
        FROM ab FULL JOIN c ON ab.period = c.period)
SELECT coalesce(abc.period, d.period) AS period, bed_days, admissions, expected_bed_days, expected_admissions,
       events, valued_amount, expected_events, budget_amount
FROM abc FULL JOIN d ON abc.period = d.period
