-- Patients with a symptom 1 to 42 days before and after their first dose day, per vaccine of that day.
WITH rec AS (
    SELECT DISTINCT a.patient, CAST(a.date AS DATE) AS d, v.id AS vaccine
    FROM appointments a
    JOIN vaccination_events e ON CAST(e.date AS DATE) = CAST(a.date AS DATE)
                             AND e.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = e.batch JOIN vaccine_types v ON v.id = b.vaccine
), dg AS (
    SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS d FROM diagnoses
), counted AS (
    SELECT * FROM rec
    WHERE d = (SELECT min(r.d) FROM rec r WHERE r.patient = rec.patient)
      AND d - 42 >= (SELECT min(d) FROM dg) AND d + 42 <= (SELECT max(d) FROM dg)
), sizes AS (
    SELECT vaccine, count(DISTINCT patient) AS patients FROM counted GROUP BY vaccine
), cases AS (
    SELECT vaccine, symptom,
      count(DISTINCT CASE WHEN dg.d < counted.d THEN counted.patient END) AS before,
      count(DISTINCT CASE WHEN dg.d > counted.d THEN counted.patient END) AS after
    FROM counted JOIN dg ON dg.patient = counted.patient
    WHERE dg.d <> counted.d AND dg.d BETWEEN counted.d - 42 AND counted.d + 42
    GROUP BY vaccine, symptom
)
SELECT vaccine, symptom, patients, before, after, after / nullif(before, 0) AS ratio
FROM cases JOIN sizes USING (vaccine)
