-- Doses on hand per site and vaccine, worked out afresh for each of 18 month ends.
WITH months AS (
    SELECT last_day(CAST(m AS DATE)) AS m
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-07-01', INTERVAL 1 MONTH) r(m)
), legs AS (
    SELECT m, batch, arrivaldate, arrivalpoint,
           rank() OVER (PARTITION BY m, batch ORDER BY departuredate DESC) AS age
    FROM months JOIN transports ON CAST(departuredate AS DATE) <= m
), located AS (
    SELECT m, batch, min(arrivalpoint) AS site FROM legs WHERE age = 1 GROUP BY m, batch
    HAVING bool_and(arrivalpoint IS NOT NULL AND coalesce(CAST(arrivaldate AS DATE) <= m, false))
), records AS (
    SELECT DISTINCT a.patient, CAST(a.date AS DATE) AS d, a.vaccinationpoint, e.batch
    FROM appointments a JOIN vaccination_events e
      ON CAST(e.date AS DATE) = CAST(a.date AS DATE) AND e.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = e.batch JOIN vaccine_types v ON v.id = b.vaccine
), stock AS (
    SELECT m, site, vaccine, coalesce(CAST(expirydate AS DATE) < m, false) AS old,
           coalesce(amount, 0) - (SELECT count(*) FROM records r WHERE r.batch = b.id AND r.d <= m) AS doses
    FROM located JOIN batches b ON b.id = located.batch
)
SELECT m AS month_end, site AS vaccinationpoint, vaccine,
       CAST(coalesce(sum(doses) FILTER (NOT old), 0) AS BIGINT) AS usable,
       CAST(coalesce(sum(doses) FILTER (old), 0) AS BIGINT) AS expired
FROM stock WHERE doses > 0 GROUP BY ALL
