-- Share of distinct patients per age group with a critical diagnosis.
WITH g AS (
    SELECT DISTINCT ssno,
      CASE WHEN age >= 0 AND age < 10 THEN '0-9' WHEN age >= 10 AND age < 20 THEN '10-19'
           WHEN age >= 20 AND age < 40 THEN '20-39' WHEN age >= 40 AND age < 60 THEN '40-59'
           WHEN age >= 60 AND age < 200 THEN '60+' END AS agegroup
    FROM (SELECT ssno, date_sub('year', CAST(birthday AS DATE), DATE '2021-06-01') AS age
          FROM patients) x
)
SELECT agegroup, count(DISTINCT ssno) AS patients,
  count(DISTINCT CASE WHEN ssno IN (SELECT d.patient FROM diagnoses d JOIN symptoms s
                                    ON s.name = d.symptom WHERE s.criticality)
                      THEN ssno END) AS critical,
  count(DISTINCT CASE WHEN ssno IN (SELECT d.patient FROM diagnoses d JOIN symptoms s
                                    ON s.name = d.symptom WHERE s.criticality)
                      THEN ssno END) * 1.0 / count(DISTINCT ssno) AS share
FROM g GROUP BY agegroup
