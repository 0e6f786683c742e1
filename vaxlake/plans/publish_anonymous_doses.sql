-- Dose counts by vaccine, age group, month and site; groups of fewer than ten patients lose the site, then the month.
WITH person AS (
    SELECT ssno, CASE WHEN count(DISTINCT CAST(birthday AS DATE)) = 1 AND count(birthday) = count(*)
                      THEN date_sub('year', min(CAST(birthday AS DATE)), DATE '2021-06-01') END AS age
    FROM patients GROUP BY ssno
), dose AS (
    SELECT DISTINCT a.patient, CAST(a.date AS DATE) AS d, a.vaccinationpoint, v.id AS vaccine
    FROM appointments a
    JOIN vaccination_events e ON CAST(e.date AS DATE) = CAST(a.date AS DATE)
                             AND e.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = e.batch JOIN vaccine_types v ON v.id = b.vaccine
), l1 AS (
    SELECT dose.patient, vaccine, strftime(d, '%Y-%m') AS month, vaccinationpoint,
      CASE WHEN age >= 0 AND age < 10 THEN '0-9' WHEN age >= 10 AND age < 20 THEN '10-19'
           WHEN age >= 20 AND age < 40 THEN '20-39' WHEN age >= 40 AND age < 60 THEN '40-59'
           WHEN age >= 60 AND age < 200 THEN '60+' ELSE 'unknown' END AS agegroup
    FROM dose LEFT JOIN person ON person.ssno = dose.patient
), g1 AS (
    SELECT vaccine, agegroup, month, vaccinationpoint, count(*) AS doses, count(DISTINCT patient) AS patients
    FROM l1 GROUP BY ALL HAVING count(DISTINCT patient) >= 10
), l2 AS (
    SELECT * FROM l1 ANTI JOIN g1 USING (vaccine, agegroup, month, vaccinationpoint)
), g2 AS (
    SELECT vaccine, agegroup, month, count(*) AS doses, count(DISTINCT patient) AS patients
    FROM l2 GROUP BY ALL HAVING count(DISTINCT patient) >= 10
), l3 AS (
    SELECT * FROM l2 ANTI JOIN g2 USING (vaccine, agegroup, month)
)
SELECT * FROM g1
UNION ALL SELECT vaccine, agegroup, month, NULL, doses, patients FROM g2
UNION ALL SELECT vaccine, agegroup, NULL, NULL, count(*), count(DISTINCT patient)
FROM l3 GROUP BY vaccine, agegroup HAVING count(DISTINCT patient) >= 10
