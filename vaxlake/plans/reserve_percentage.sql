-- Mean plus population standard deviation of patients / batch amount * 100 per event.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), p AS (
    SELECT ev.d, ev.vaccinationpoint, ev.batch, b.amount,
      (SELECT count(DISTINCT a.patient) FROM appointments a
       WHERE CAST(a.date AS DATE) = ev.d AND a.vaccinationpoint = ev.vaccinationpoint) AS n
    FROM ev JOIN batches b ON b.id = ev.batch
)
SELECT avg(n * 100.0 / amount) + stddev_pop(n * 100.0 / amount) AS reserve_percentage
FROM p WHERE n > 0 AND amount IS NOT NULL AND amount <> 0
