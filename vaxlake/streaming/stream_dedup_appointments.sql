-- One row per (patient, day, site) with the earliest time among its rows.
SELECT patient, CAST(date AS DATE) AS date, vaccinationpoint, min(date) AS first_time
FROM appointments GROUP BY patient, CAST(date AS DATE), vaccinationpoint
