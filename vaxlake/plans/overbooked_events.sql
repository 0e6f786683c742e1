-- Events whose distinct patients exceed the batch amount.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), p AS (
    SELECT ev.d, ev.vaccinationpoint, ev.batch, b.amount,
      (SELECT count(DISTINCT a.patient) FROM appointments a
       WHERE CAST(a.date AS DATE) = ev.d AND a.vaccinationpoint = ev.vaccinationpoint) AS doses
    FROM ev JOIN batches b ON b.id = ev.batch WHERE b.amount IS NOT NULL
)
SELECT d AS date, vaccinationpoint, batch, doses, amount FROM p WHERE doses > amount
