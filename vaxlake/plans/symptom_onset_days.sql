-- Diagnoses after a dose per vaccine id and symptom, and mean days from the latest dose day.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT DISTINCT doses.patient, doses.d, v.id AS vaccine
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint
          FROM appointments) doses
    JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
), dg AS (
    SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS d FROM diagnoses
), prev AS (
    SELECT dg.patient, dg.symptom, dg.d,
      (SELECT max(rec.d) FROM rec WHERE rec.patient = dg.patient AND rec.d < dg.d) AS p
    FROM dg
)
SELECT rec.vaccine, prev.symptom, count(*) AS diagnoses,
       avg(date_diff('day', prev.p, prev.d)) AS mean_days
FROM prev JOIN rec ON rec.patient = prev.patient AND rec.d = prev.p
GROUP BY rec.vaccine, prev.symptom
