-- Unvaccinated staff and the distinct event days at their site on their shift weekdays.
SELECT s.ssno, s.name, s.vaccinationpoint, count(DISTINCT CAST(e.date AS DATE)) AS event_days
FROM staff s
JOIN vaccination_events e ON e.vaccinationpoint = s.vaccinationpoint
WHERE s.vaccinationstatus = false
  AND EXISTS (SELECT 1 FROM shifts sh WHERE sh.employee = s.ssno
              AND sh.weekday = dayname(CAST(e.date AS DATE)))
GROUP BY s.ssno, s.name, s.vaccinationpoint
