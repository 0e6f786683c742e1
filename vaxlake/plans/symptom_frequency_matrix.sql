-- Frequency labels per symptom for the six catalogue vaccine ids.
WITH doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
), events AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), records AS (
    SELECT doses.patient, doses.d, vt.id AS vaccine
    FROM doses
    JOIN events ON events.d = doses.d AND events.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = events.batch JOIN vaccine_types vt ON vt.id = b.vaccine
), recipients AS (
    SELECT vaccine, count(DISTINCT patient) AS n FROM records GROUP BY vaccine
), cases AS (
    SELECT r.vaccine, dg.symptom, count(DISTINCT r.patient) AS k
    FROM records r JOIN diagnoses dg ON dg.patient = r.patient AND CAST(dg.date AS DATE) > r.d
    GROUP BY r.vaccine, dg.symptom
), f AS (
    SELECT c.vaccine, c.symptom, CAST((2000000 * c.k + r.n) // (2 * r.n) AS DOUBLE) / 1000000 AS fr
    FROM cases c JOIN recipients r ON r.vaccine = c.vaccine
), lab AS (
    SELECT vaccine, symptom, CASE WHEN fr <= 0 THEN '-' WHEN fr <= 0.05 THEN 'rare'
                                  WHEN fr <= 0.1 THEN 'common' ELSE 'very common' END AS l
    FROM f
)
SELECT s.symptom,
  coalesce((SELECT l FROM lab WHERE lab.symptom = s.symptom AND vaccine = 'V01'), '-') AS v01,
  coalesce((SELECT l FROM lab WHERE lab.symptom = s.symptom AND vaccine = 'V02'), '-') AS v02,
  coalesce((SELECT l FROM lab WHERE lab.symptom = s.symptom AND vaccine = 'V03'), '-') AS v03,
  coalesce((SELECT l FROM lab WHERE lab.symptom = s.symptom AND vaccine = 'V04'), '-') AS v04,
  coalesce((SELECT l FROM lab WHERE lab.symptom = s.symptom AND vaccine = 'V05'), '-') AS v05,
  coalesce((SELECT l FROM lab WHERE lab.symptom = s.symptom AND vaccine = 'V06'), '-') AS v06
FROM (SELECT DISTINCT symptom FROM lab) s
