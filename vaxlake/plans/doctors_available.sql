-- Doctors with a Wednesday shift at a site whose address contains 'HELSINKI'.
SELECT s.name AS doctor
FROM staff s
WHERE s.role = 'doctor'
  AND EXISTS (SELECT 1 FROM shifts sh WHERE sh.employee = s.ssno AND sh.weekday = 'Wednesday')
  AND EXISTS (SELECT 1 FROM sites v WHERE v.name = s.vaccinationpoint
              AND strpos(v.address, 'HELSINKI') > 0)
