-- Distinct staff on shift per site and weekday, Monday to Friday.
SELECT s.vaccinationpoint,
  count(DISTINCT CASE WHEN sh.weekday = 'Monday' THEN s.ssno END) AS monday,
  count(DISTINCT CASE WHEN sh.weekday = 'Tuesday' THEN s.ssno END) AS tuesday,
  count(DISTINCT CASE WHEN sh.weekday = 'Wednesday' THEN s.ssno END) AS wednesday,
  count(DISTINCT CASE WHEN sh.weekday = 'Thursday' THEN s.ssno END) AS thursday,
  count(DISTINCT CASE WHEN sh.weekday = 'Friday' THEN s.ssno END) AS friday
FROM staff s LEFT JOIN shifts sh ON sh.employee = s.ssno
GROUP BY s.vaccinationpoint
