SELECT a.vaccinationpoint, a.date, a.patients, coalesce(s.staff, 0) AS staff, a.patients / s.staff AS patients_per_staff
FROM (SELECT vaccinationpoint, CAST(date AS date) AS date, count(DISTINCT patient) AS patients
      FROM appointments GROUP BY ALL) a
LEFT JOIN (SELECT s.vaccinationpoint, h.weekday, count(DISTINCT s.ssno) AS staff
           FROM staff s JOIN shifts h ON h.employee = s.ssno GROUP BY ALL) s
  ON s.vaccinationpoint = a.vaccinationpoint AND s.weekday = dayname(a.date)
