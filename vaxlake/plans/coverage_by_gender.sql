-- Distinct patients per stored gender and how many have any appointment.
SELECT gender, count(DISTINCT ssno) AS patients,
  count(DISTINCT CASE WHEN ssno IN (SELECT patient FROM appointments) THEN ssno END) AS vaccinated,
  count(DISTINCT CASE WHEN ssno IN (SELECT patient FROM appointments) THEN ssno END) * 1.0
    / count(DISTINCT ssno) AS share
FROM patients GROUP BY gender
