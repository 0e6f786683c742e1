-- Patient days with appointments at two or more distinct sites.
SELECT patient, CAST(date AS DATE) AS date, count(DISTINCT vaccinationpoint) AS sites
FROM appointments GROUP BY patient, CAST(date AS DATE)
HAVING count(DISTINCT vaccinationpoint) >= 2
