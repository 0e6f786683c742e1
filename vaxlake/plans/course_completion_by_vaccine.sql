-- Patients starting with each vaccine on their first dose day, and how many
-- reached its required number of distinct dose days.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT doses.patient, doses.d, v.id AS vaccine, v.requireddoses
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint
          FROM appointments) doses
    JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
), firsts AS (
    SELECT DISTINCT r.patient, r.vaccine, r.requireddoses FROM rec r
    WHERE r.d = (SELECT min(x.d) FROM rec x WHERE x.patient = r.patient)
), days AS (SELECT patient, count(DISTINCT d) AS n FROM rec GROUP BY patient)
SELECT f.vaccine, count(*) AS started,
       count(*) FILTER (WHERE days.n >= f.requireddoses) AS completed,
       count(*) FILTER (WHERE days.n >= f.requireddoses) * 1.0 / count(*) AS share
FROM firsts f JOIN days ON days.patient = f.patient
GROUP BY f.vaccine
