-- Spare doses for June 2021 matched with missing ones, one numbered row per dose on each side.
WITH legs AS (
    SELECT batch, arrivaldate, arrivalpoint, rank() OVER (PARTITION BY batch ORDER BY departuredate DESC) AS age
    FROM transports WHERE CAST(departuredate AS DATE) <= DATE '2021-05-31'
), located AS (
    SELECT batch, min(arrivalpoint) AS site FROM legs WHERE age = 1 GROUP BY batch
    HAVING bool_and(arrivalpoint IS NOT NULL AND coalesce(CAST(arrivaldate AS DATE) <= DATE '2021-05-31', false))
), records AS (
    SELECT DISTINCT a.patient, CAST(a.date AS DATE) AS d, a.vaccinationpoint AS site, e.batch, b.vaccine
    FROM appointments a JOIN vaccination_events e
      ON CAST(e.date AS DATE) = CAST(a.date AS DATE) AND e.vaccinationpoint = a.vaccinationpoint
    JOIN batches b ON b.id = e.batch JOIN vaccine_types v ON v.id = b.vaccine
), stock AS (
    SELECT b.id AS batch, site, vaccine, CAST(expirydate AS DATE) AS expires,
           coalesce(amount, 0) - (SELECT count(*) FROM records r WHERE r.batch = b.id AND r.d <= DATE '2021-05-31') AS doses
    FROM located JOIN batches b ON b.id = located.batch WHERE CAST(expirydate AS DATE) > DATE '2021-06-30'
), need AS (
    SELECT site, vaccine, count(DISTINCT (patient, d)) AS n FROM records
    WHERE d BETWEEN DATE '2021-05-01' AND DATE '2021-05-31' GROUP BY site, vaccine
), held AS (
    SELECT *, row_number() OVER (PARTITION BY site, vaccine ORDER BY expires, batch, k) AS place
    FROM (SELECT *, unnest(range(doses)) AS k FROM stock WHERE doses > 0)
), spare AS (
    SELECT held.*, row_number() OVER (PARTITION BY vaccine ORDER BY expires, batch, k) AS q
    FROM held LEFT JOIN need USING (site, vaccine) WHERE place > coalesce(n, 0)
), short AS (
    SELECT need.site, need.vaccine, n - coalesce((SELECT count(*) FROM held h
           WHERE h.site = need.site AND h.vaccine = need.vaccine), 0) AS missing
    FROM need
), wanted AS (
    SELECT site, vaccine, row_number() OVER (PARTITION BY vaccine ORDER BY missing DESC, site, k) AS q
    FROM (SELECT *, unnest(range(missing)) AS k FROM short WHERE missing > 0)
)
SELECT spare.batch, vaccine, spare.site AS from_site, wanted.site AS to_site, count(*) AS doses
FROM spare JOIN wanted USING (vaccine, q) GROUP BY ALL
