-- Dose days that call for a further dose within 84 days which did not come, once those have passed.
WITH rec AS (
    SELECT DISTINCT a.patient, CAST(a.date AS DATE) AS d, v.requireddoses
    FROM appointments a
    JOIN vaccination_events e ON CAST(e.date AS DATE) = CAST(a.date AS DATE)
                             AND e.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = e.batch JOIN vaccine_types v ON v.id = b.vaccine
), days AS (
    SELECT patient, d, max(requireddoses) AS required,
           row_number() OVER (PARTITION BY patient ORDER BY d) AS n,
           lead(d) OVER (PARTITION BY patient ORDER BY d) AS following
    FROM rec GROUP BY patient, d
), numbered AS (
    SELECT *, first_value(required) OVER (PARTITION BY patient ORDER BY d) AS doses_required FROM days
)
SELECT patient, d AS last_date, CAST(n + 1 AS INTEGER) AS dose_number, d + 84 AS due_date
FROM numbered
WHERE n < doses_required AND (following IS NULL OR following > d + 84)
  AND d + 84 < (SELECT max(CAST(date AS DATE)) FROM appointments)
