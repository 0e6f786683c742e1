-- Patients whose distinct dose days by 2021-06-01 are fewer than their first day's requirement.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT doses.patient, doses.d, v.requireddoses
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint
          FROM appointments) doses
    JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
    WHERE doses.d <= DATE '2021-06-01'
), per AS (
    SELECT patient, count(DISTINCT d) AS doses_taken, min(d) AS first_d, max(d) AS last_date
    FROM rec GROUP BY patient
)
SELECT per.patient, per.doses_taken,
  (SELECT max(requireddoses) FROM rec WHERE rec.patient = per.patient AND rec.d = per.first_d)
    AS doses_required,
  per.last_date
FROM per
WHERE per.doses_taken < (SELECT max(requireddoses) FROM rec
                         WHERE rec.patient = per.patient AND rec.d = per.first_d)
