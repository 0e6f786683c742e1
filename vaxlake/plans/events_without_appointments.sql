-- Distinct events with no appointment that day at that site.
SELECT DISTINCT CAST(e.date AS DATE) AS date, e.vaccinationpoint, e.batch
FROM vaccination_events e
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.vaccinationpoint = e.vaccinationpoint
                  AND CAST(a.date AS DATE) = CAST(e.date AS DATE))
