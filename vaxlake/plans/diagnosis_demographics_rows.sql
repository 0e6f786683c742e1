-- Distinct diagnoses joined to distinct patient rows on ssno.
SELECT p.ssno, p.gender, p.birthday AS dateofbirth, d.symptom, d.d AS diagnosisdate
FROM (SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, gender FROM patients) p
JOIN (SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS d FROM diagnoses) d
  ON d.patient = p.ssno
