-- First departure, last arrival, days between and distinct legs per shipped batch.
WITH legs AS (SELECT DISTINCT * FROM transports)
SELECT batch, min(CAST(departuredate AS DATE)) AS first_departure,
  max(CAST(arrivaldate AS DATE)) AS last_arrival,
  CAST(date_diff('day', min(CAST(departuredate AS DATE)), max(CAST(arrivaldate AS DATE)))
       AS INTEGER) AS transit_days,
  count(*) AS legs
FROM legs GROUP BY batch HAVING max(arrivaldate) IS NOT NULL
