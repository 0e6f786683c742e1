-- Distinct critical diagnoses with the latest appointment day on or before them.
SELECT d.patient, d.symptom, d.d AS date,
  (SELECT max(CAST(a.date AS DATE)) FROM appointments a
   WHERE a.patient = d.patient AND CAST(a.date AS DATE) <= d.d) AS last_dose_date
FROM (SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS d FROM diagnoses) d
WHERE d.symptom IN (SELECT name FROM symptoms WHERE criticality)
