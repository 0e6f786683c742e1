-- Symptom frequency per vaccine name and recipient age group on 2021-06-01.
WITH doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
), events AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), records AS (
    SELECT doses.patient, doses.d, vt.name AS vaccine
    FROM doses
    JOIN events ON events.d = doses.d AND events.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = events.batch JOIN vaccine_types vt ON vt.id = b.vaccine
), ages AS (
    SELECT DISTINCT ssno AS patient,
      CASE WHEN age >= 0 AND age < 10 THEN '0-9' WHEN age >= 10 AND age < 20 THEN '10-19'
           WHEN age >= 20 AND age < 40 THEN '20-39' WHEN age >= 40 AND age < 60 THEN '40-59'
           WHEN age >= 60 AND age < 200 THEN '60+' END AS agegroup
    FROM (SELECT ssno, date_sub('year', CAST(birthday AS DATE), DATE '2021-06-01') AS age
          FROM patients) x
), rg AS (
    SELECT r.patient, r.d, r.vaccine, a.agegroup FROM records r JOIN ages a ON a.patient = r.patient
    WHERE a.agegroup IS NOT NULL
), recipients AS (
    SELECT vaccine, agegroup, count(DISTINCT patient) AS n FROM rg GROUP BY vaccine, agegroup
), cases AS (
    SELECT rg.vaccine, rg.agegroup, dg.symptom, count(DISTINCT rg.patient) AS k
    FROM rg JOIN diagnoses dg ON dg.patient = rg.patient AND CAST(dg.date AS DATE) > rg.d
    GROUP BY rg.vaccine, rg.agegroup, dg.symptom
)
SELECT c.vaccine, c.agegroup, c.symptom,
       CAST((2000000 * c.k + r.n) // (2 * r.n) AS DOUBLE) / 1000000 AS frequency
FROM cases c JOIN recipients r ON r.vaccine = c.vaccine AND r.agegroup = c.agegroup
