-- Numbered distinct dose days per patient and the gap to the previous one.
WITH days AS (SELECT DISTINCT patient, CAST(date AS DATE) AS d FROM appointments)
SELECT x.patient,
  CAST((SELECT count(*) FROM days y WHERE y.patient = x.patient AND y.d <= x.d) AS INTEGER)
    AS dose_number,
  x.d AS date,
  CAST(date_diff('day', (SELECT max(y.d) FROM days y WHERE y.patient = x.patient AND y.d < x.d),
                 x.d) AS INTEGER) AS days_since_previous
FROM days x
WHERE EXISTS (SELECT 1 FROM days y WHERE y.patient = x.patient AND y.d < x.d)
