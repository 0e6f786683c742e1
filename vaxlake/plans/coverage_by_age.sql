-- Share of each age group at each dose count, formatted with two decimals.
WITH hist AS (
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT doses.patient, doses.d, v.name AS vname
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint
          FROM appointments) doses
    JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
), days AS (SELECT DISTINCT patient, d FROM rec
), ranked AS (
    SELECT x.patient, x.d, (SELECT count(*) FROM days y
                            WHERE y.patient = x.patient AND y.d < x.d) + 1 AS k
    FROM days x
), first AS (
    SELECT rec.patient, rec.d, rec.vname FROM rec
    JOIN ranked r ON r.patient = rec.patient AND r.d = rec.d AND r.k = 1
), second AS (
    SELECT DISTINCT rec.patient, rec.d, rec.vname FROM rec
    JOIN ranked r ON r.patient = rec.patient AND r.d = rec.d AND r.k = 2
)
SELECT p.ssno AS patientssno, f.d AS date1, f.vname AS vaccinetype1, s.d AS date2,
       s.vname AS vaccinetype2
FROM (SELECT DISTINCT ssno FROM patients) p
LEFT JOIN first f ON f.patient = p.ssno LEFT JOIN second s ON s.patient = p.ssno
), groups AS (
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
), pdc AS (
    SELECT g.agegroup, (h.date1 IS NOT NULL)::INT + (h.date2 IS NOT NULL)::INT AS status
    FROM groups g JOIN hist h ON h.patientssno = g.ssno WHERE g.agegroup IS NOT NULL
), tot AS (
    SELECT agegroup, count(*) AS n FROM pdc GROUP BY agegroup
), statuses AS (SELECT DISTINCT status FROM pdc)
SELECT CAST(s.status AS INTEGER) AS vaccinationstatus,

  CASE WHEN (SELECT n FROM tot WHERE agegroup = '0-9') IS NULL THEN '-'
       ELSE printf('%.2f', (SELECT count(*) FROM pdc WHERE agegroup = '0-9' AND pdc.status = s.status)
                    * 100.0 / (SELECT n FROM tot WHERE agegroup = '0-9')) || '%' END AS age_0_9,
  CASE WHEN (SELECT n FROM tot WHERE agegroup = '10-19') IS NULL THEN '-'
       ELSE printf('%.2f', (SELECT count(*) FROM pdc WHERE agegroup = '10-19' AND pdc.status = s.status)
                    * 100.0 / (SELECT n FROM tot WHERE agegroup = '10-19')) || '%' END AS age_10_19,
  CASE WHEN (SELECT n FROM tot WHERE agegroup = '20-39') IS NULL THEN '-'
       ELSE printf('%.2f', (SELECT count(*) FROM pdc WHERE agegroup = '20-39' AND pdc.status = s.status)
                    * 100.0 / (SELECT n FROM tot WHERE agegroup = '20-39')) || '%' END AS age_20_39,
  CASE WHEN (SELECT n FROM tot WHERE agegroup = '40-59') IS NULL THEN '-'
       ELSE printf('%.2f', (SELECT count(*) FROM pdc WHERE agegroup = '40-59' AND pdc.status = s.status)
                    * 100.0 / (SELECT n FROM tot WHERE agegroup = '40-59')) || '%' END AS age_40_59,
  CASE WHEN (SELECT n FROM tot WHERE agegroup = '60+') IS NULL THEN '-'
       ELSE printf('%.2f', (SELECT count(*) FROM pdc WHERE agegroup = '60+' AND pdc.status = s.status)
                    * 100.0 / (SELECT n FROM tot WHERE agegroup = '60+')) || '%' END AS age_60_plus
FROM statuses s
