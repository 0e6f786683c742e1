-- Share of each vaccine's recipients diagnosed with a symptom on a day strictly
-- after any of their doses of that vaccine, rounded half up to 6 places.
WITH doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
), events AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), records AS (
    SELECT doses.patient, doses.d, vt.name AS vaccine
    FROM doses
    JOIN events ON events.d = doses.d AND events.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = events.batch
    JOIN vaccine_types vt ON vt.id = b.vaccine
), recipients AS (
    SELECT vaccine, COUNT(DISTINCT patient) AS n FROM records GROUP BY vaccine
), cases AS (
    SELECT r.vaccine, dg.symptom, COUNT(DISTINCT r.patient) AS k
    FROM records r
    JOIN diagnoses dg ON dg.patient = r.patient AND CAST(dg.date AS DATE) > r.d
    GROUP BY r.vaccine, dg.symptom
)
SELECT c.vaccine, c.symptom,
       CAST((2000000 * c.k + r.n) // (2 * r.n) AS DOUBLE) / 1000000 AS frequency
FROM cases c JOIN recipients r ON r.vaccine = c.vaccine
