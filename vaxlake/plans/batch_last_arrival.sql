-- Each batch's location beside the distinct sites of its latest arrival day.
WITH arr AS (
    SELECT DISTINCT batch, CAST(arrivaldate AS DATE) AS d, arrivalpoint
    FROM transports WHERE arrivaldate IS NOT NULL
), last AS (
    SELECT a.batch, a.arrivalpoint FROM arr a
    WHERE NOT EXISTS (SELECT 1 FROM arr b WHERE b.batch = a.batch AND b.d > a.d)
)
SELECT b.id, b.location AS currentlocation, l.arrivalpoint AS latestarrivallocation
FROM batches b LEFT JOIN last l ON l.batch = b.id
