-- Patients whose matched doses span two or more vaccine ids.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
)
SELECT a.patient, count(DISTINCT v.id) AS vaccines
FROM appointments a
JOIN ev ON ev.d = CAST(a.date AS DATE) AND ev.vaccinationpoint = a.vaccinationpoint
JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
GROUP BY a.patient HAVING count(DISTINCT v.id) >= 2
