-- Distinct doses per vaccine id and day, with the running total per vaccine.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), g AS (
    SELECT v.id AS vaccine, CAST(a.date AS DATE) AS d,
           count(DISTINCT (a.patient, a.vaccinationpoint)) AS doses
    FROM appointments a
    JOIN ev ON ev.d = CAST(a.date AS DATE) AND ev.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
    GROUP BY v.id, CAST(a.date AS DATE)
)
SELECT vaccine, d AS date, doses,
  (SELECT CAST(sum(h.doses) AS BIGINT) FROM g h WHERE h.vaccine = g.vaccine AND h.d <= g.d)
    AS cumulative
FROM g
