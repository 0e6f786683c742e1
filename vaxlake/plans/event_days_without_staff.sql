-- Distinct event (day, site) pairs where no staff of the site has a shift on that weekday.
SELECT DISTINCT CAST(e.date AS DATE) AS date, e.vaccinationpoint,
       dayname(CAST(e.date AS DATE)) AS weekday
FROM vaccination_events e
WHERE NOT EXISTS (SELECT 1 FROM staff s JOIN shifts sh ON sh.employee = s.ssno
                  WHERE s.vaccinationpoint = e.vaccinationpoint
                    AND sh.weekday = dayname(CAST(e.date AS DATE)))
