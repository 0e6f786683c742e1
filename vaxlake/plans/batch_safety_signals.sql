WITH given AS (
  SELECT DISTINCT a.patient, CAST(a.date AS date) AS date, b.id AS batch, b.vaccine
  FROM appointments a
  JOIN vaccination_events e ON e.vaccinationpoint = a.vaccinationpoint AND CAST(e.date AS date) = CAST(a.date AS date)
  JOIN batches b ON b.id = e.batch
  JOIN vaccine_types v ON v.id = b.vaccine
), each AS (
  SELECT g.batch, g.vaccine, count(DISTINCT g.patient) AS recipients, count(DISTINCT d.patient) AS cases
  FROM given g
  LEFT JOIN (SELECT d.patient, CAST(d.date AS date) AS date FROM diagnoses d
             JOIN symptoms s ON s.name = d.symptom AND s.criticality) d
    ON d.patient = g.patient AND d.date - g.date BETWEEN 1 AND 42
  GROUP BY g.batch, g.vaccine
), rated AS (
  SELECT *, recipients * sum(cases) OVER (PARTITION BY vaccine) / sum(recipients) OVER (PARTITION BY vaccine) AS expected
  FROM each
)
SELECT batch, vaccine, recipients, cases, expected, CASE WHEN expected > 0 THEN cases / expected END AS ratio FROM rated
