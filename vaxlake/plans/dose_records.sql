-- Each distinct dose with every matching distinct event, its batch and vaccine.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
)
SELECT doses.patient, doses.d AS date, doses.vaccinationpoint, ev.batch, v.id AS vaccine,
       v.name AS vaccinename
FROM doses JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
