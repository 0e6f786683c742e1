-- Non-null role, weekday and gender values outside their allowed sets.
SELECT 'staff' AS "table", 'role' AS "column", role AS value, count(*) AS rows FROM staff
WHERE role IS NOT NULL AND role NOT IN ('doctor', 'nurse') GROUP BY role
UNION ALL
SELECT 'shifts', 'weekday', weekday, count(*) FROM shifts
WHERE weekday IS NOT NULL
  AND weekday NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') GROUP BY weekday
UNION ALL
SELECT 'patients', 'gender', gender, count(*) FROM patients
WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M', 'O') GROUP BY gender
