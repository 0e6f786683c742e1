-- Waiting patients and single free places, both numbered per site and vaccine and joined by number.
WITH events AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint AS site, batch FROM vaccination_events
), records AS (
    SELECT a.patient, a.d, a.site, b.vaccine, v.requireddoses
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint AS site FROM appointments) a
    JOIN events e ON e.d = a.d AND e.site = a.site
    JOIN batches b ON b.id = e.batch JOIN vaccine_types v ON v.id = b.vaccine
    WHERE a.d <= DATE '2021-06-01'
), per AS (
    SELECT patient, min(d) AS first_d, max(d) AS last_d, count(DISTINCT d) AS taken FROM records GROUP BY patient
), due AS (
    SELECT patient, last_d FROM per
    WHERE taken < (SELECT max(requireddoses) FROM records r WHERE r.patient = per.patient AND r.d = first_d)
      AND patient NOT IN (SELECT patient FROM appointments WHERE CAST(date AS DATE) > DATE '2021-06-01')
), queue AS (
    SELECT patient, last_d, site, vaccine,
           row_number() OVER (PARTITION BY site, vaccine ORDER BY last_d, patient) AS number
    FROM (SELECT due.patient, last_d, site, vaccine FROM due JOIN records r ON r.patient = due.patient AND r.d = last_d
          QUALIFY row_number() OVER (PARTITION BY due.patient ORDER BY site, vaccine) = 1)
), free AS (
    SELECT e.d, e.site, e.batch, b.vaccine, b.amount - (
        SELECT count(DISTINCT patient) FROM appointments a
        WHERE CAST(a.date AS DATE) = e.d AND a.vaccinationpoint = e.site) AS n
    FROM events e JOIN batches b ON b.id = e.batch
    WHERE e.d > DATE '2021-06-01' AND CAST(b.expirydate AS DATE) >= e.d
), places AS (
    SELECT d, site, batch, vaccine, row_number() OVER (PARTITION BY site, vaccine ORDER BY d, batch) AS number
    FROM (SELECT *, unnest(range(CAST(greatest(coalesce(n, 0), 0) AS BIGINT))) FROM free)
)
SELECT q.patient, q.site AS vaccinationpoint, q.vaccine, q.last_d AS last_date, p.d AS date, p.batch
FROM queue q LEFT JOIN places p ON p.site = q.site AND p.vaccine = q.vaccine AND p.number = q.number
