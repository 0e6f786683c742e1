-- Number of dose-history rows with a first (second) dose on or before each such day.
WITH hist AS (
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT doses.patient, doses.d, v.name AS vname
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint
          FROM appointments) doses
    JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
), days AS (SELECT DISTINCT patient, d FROM rec
), ranked AS (
    SELECT x.patient, x.d, (SELECT count(*) FROM days y
                            WHERE y.patient = x.patient AND y.d < x.d) + 1 AS k
    FROM days x
), first AS (
    SELECT rec.patient, rec.d, rec.vname FROM rec
    JOIN ranked r ON r.patient = rec.patient AND r.d = rec.d AND r.k = 1
), second AS (
    SELECT DISTINCT rec.patient, rec.d, rec.vname FROM rec
    JOIN ranked r ON r.patient = rec.patient AND r.d = rec.d AND r.k = 2
)
SELECT p.ssno AS patientssno, f.d AS date1, f.vname AS vaccinetype1, s.d AS date2,
       s.vname AS vaccinetype2
FROM (SELECT DISTINCT ssno FROM patients) p
LEFT JOIN first f ON f.patient = p.ssno LEFT JOIN second s ON s.patient = p.ssno
), long AS (
    SELECT 1 AS dose, date1 AS d FROM hist WHERE date1 IS NOT NULL
    UNION ALL
    SELECT 2 AS dose, date2 AS d FROM hist WHERE date2 IS NOT NULL
)
SELECT CAST(x.dose AS INTEGER) AS dose, x.d AS date,
  (SELECT count(*) FROM long y WHERE y.dose = x.dose AND y.d <= x.d) AS total
FROM (SELECT DISTINCT dose, d FROM long) x
