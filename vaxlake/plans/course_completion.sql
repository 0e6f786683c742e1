-- 1 when a dose record on the table's earliest appointment day requires at most
-- the patient's distinct (day, site) appointments.
WITH taken AS (
    SELECT patient, count(DISTINCT (CAST(date AS DATE), vaccinationpoint)) AS n
    FROM appointments GROUP BY patient
), ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT DISTINCT a.patient, CAST(a.date AS DATE) AS d, a.vaccinationpoint, ev.batch,
           v.requireddoses
    FROM appointments a
    JOIN ev ON ev.d = CAST(a.date AS DATE) AND ev.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
)
SELECT DISTINCT p.ssno, p.name, CAST(p.birthday AS DATE) AS birthday, p.gender,
  CASE WHEN EXISTS (
      SELECT 1 FROM rec JOIN taken ON taken.patient = rec.patient
      WHERE rec.patient = p.ssno AND rec.requireddoses <= taken.n
        AND rec.d = (SELECT min(CAST(date AS DATE)) FROM appointments))
  THEN 1 ELSE 0 END AS vaccinationstatus
FROM patients p
