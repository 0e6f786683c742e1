-- Staff who are also patients, with their distinct (day, site) appointments.
SELECT s.ssno, s.vaccinationstatus,
  (SELECT count(DISTINCT (CAST(a.date AS DATE), a.vaccinationpoint)) FROM appointments a
   WHERE a.patient = s.ssno) AS doses
FROM staff s
WHERE s.ssno IN (SELECT ssno FROM patients)
