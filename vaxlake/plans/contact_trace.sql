-- Patients at the index employee's site in the window, plus the site's other staff.
WITH idx AS (
    SELECT ssno, vaccinationpoint FROM staff
    WHERE vaccinationpoint = 'Central Arena Mass Vaccination Centre'
    ORDER BY ssno LIMIT 1
)
SELECT p.ssno, p.name FROM patients p
WHERE p.ssno IN (SELECT a.patient FROM appointments a, idx
                 WHERE a.vaccinationpoint = idx.vaccinationpoint
                   AND CAST(a.date AS DATE) BETWEEN DATE '2021-05-05' AND DATE '2021-05-15')
UNION
SELECT s.ssno, s.name FROM staff s, idx
WHERE s.vaccinationpoint = idx.vaccinationpoint AND s.ssno <> idx.ssno
