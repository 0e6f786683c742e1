-- Every matched dose of (ssno, name) pairs with a critical diagnosis after 2021-05-10.
WITH q AS (
    SELECT DISTINCT p.ssno, p.name FROM patients p
    WHERE EXISTS (SELECT 1 FROM diagnoses d JOIN symptoms s ON s.name = d.symptom
                  WHERE d.patient = p.ssno AND s.criticality
                    AND CAST(d.date AS DATE) > DATE '2021-05-10')
), doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
), ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
)
SELECT q.ssno, q.name, ev.batch, b.vaccine, doses.d AS date, doses.vaccinationpoint
FROM q JOIN doses ON doses.patient = q.ssno
JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
JOIN batches b ON b.id = ev.batch
