-- Distinct patient rows with their age group on 2021-06-01.
WITH p AS (
    SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, gender FROM patients
), a AS (
    SELECT *, date_sub('year', birthday, DATE '2021-06-01') AS age FROM p
)
SELECT ssno, name, birthday, gender,
  CASE WHEN age >= 0 AND age < 10 THEN '0-9' WHEN age >= 10 AND age < 20 THEN '10-19'
       WHEN age >= 20 AND age < 40 THEN '20-39' WHEN age >= 40 AND age < 60 THEN '40-59'
       WHEN age >= 60 AND age < 200 THEN '60+' END AS agegroup
FROM a
