-- Distinct patients per site and calendar day.
SELECT vaccinationpoint, CAST(date AS DATE) AS date, count(DISTINCT patient) AS doses
FROM appointments GROUP BY vaccinationpoint, CAST(date AS DATE)
