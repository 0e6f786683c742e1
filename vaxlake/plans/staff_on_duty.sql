-- Staff with a Monday shift whose site holds a vaccination event on 2021-05-10.
SELECT s.ssno, s.name, s.phone, s.role, s.vaccinationstatus, s.vaccinationpoint
FROM staff s
WHERE EXISTS (SELECT 1 FROM shifts sh WHERE sh.employee = s.ssno AND sh.weekday = 'Monday')
  AND EXISTS (SELECT 1 FROM vaccination_events e
              WHERE e.vaccinationpoint = s.vaccinationpoint
                AND CAST(e.date AS DATE) = DATE '2021-05-10')
