-- Batches whose location differs from a latest arrival site, with that site's phone.
WITH arr AS (
    SELECT DISTINCT batch, CAST(arrivaldate AS DATE) AS d, arrivalpoint
    FROM transports WHERE arrivaldate IS NOT NULL
), last AS (
    SELECT a.batch, a.arrivalpoint FROM arr a
    WHERE NOT EXISTS (SELECT 1 FROM arr b WHERE b.batch = a.batch AND b.d > a.d)
)
SELECT b.id, s.phone
FROM batches b JOIN last l ON l.batch = b.id JOIN sites s ON s.name = l.arrivalpoint
WHERE b.location IS NOT NULL AND b.location <> l.arrivalpoint
