-- Dose records whose day is after the batch's expiry day.
WITH doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
), ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
)
SELECT doses.patient, doses.d AS date, doses.vaccinationpoint, ev.batch,
  CAST(b.expirydate AS DATE) AS expirydate,
  CAST(date_diff('day', CAST(b.expirydate AS DATE), doses.d) AS INTEGER) AS days_past_expiry
FROM doses JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
WHERE doses.d > CAST(b.expirydate AS DATE)
