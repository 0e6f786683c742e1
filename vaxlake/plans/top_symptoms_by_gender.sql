-- Three most counted symptoms per gender F and M, ties by symptom name.
WITH rows_ AS (
    SELECT p.gender, d.symptom
    FROM (SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, gender FROM patients) p
    JOIN (SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS d FROM diagnoses) d
      ON d.patient = p.ssno
    WHERE p.gender IN ('F', 'M')
), c AS (SELECT gender, symptom, count(*) AS n FROM rows_ GROUP BY gender, symptom)
SELECT gender, symptom, n AS count FROM c
WHERE (SELECT count(*) FROM c c2 WHERE c2.gender = c.gender
       AND (c2.n > c.n OR (c2.n = c.n AND c2.symptom < c.symptom))) < 3
