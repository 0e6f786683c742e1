-- Distinct matched doses per batch against its amount.
WITH doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
), ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT doses.patient, doses.d, doses.vaccinationpoint, ev.batch
    FROM doses JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
), used AS (
    SELECT batch, count(DISTINCT (patient, d, vaccinationpoint)) AS n FROM rec GROUP BY batch
)
SELECT b.id, b.amount, coalesce(u.n, 0) AS doses, b.amount - coalesce(u.n, 0) AS remaining,
  CASE WHEN b.amount IS NULL THEN NULL ELSE coalesce(u.n, 0) > b.amount END AS overused
FROM batches b LEFT JOIN used u ON u.batch = b.id
