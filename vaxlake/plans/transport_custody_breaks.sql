-- Legs whose departure site is none of the arrival sites of the previous arrived legs.
WITH legs AS (SELECT DISTINCT batch, departuredate, departurepoint FROM transports),
prev AS (
    SELECT l.batch, l.departuredate, l.departurepoint,
      (SELECT max(p.departuredate) FROM transports p WHERE p.batch = l.batch
       AND p.arrivaldate IS NOT NULL AND p.departuredate < l.departuredate) AS pd
    FROM legs l
)
SELECT prev.batch, prev.departuredate, prev.departurepoint,
  (SELECT min(p.arrivalpoint) FROM transports p WHERE p.batch = prev.batch
   AND p.departuredate = prev.pd AND p.arrivaldate IS NOT NULL) AS expected_from
FROM prev
WHERE prev.pd IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM transports p WHERE p.batch = prev.batch
                  AND p.departuredate = prev.pd AND p.arrivaldate IS NOT NULL
                  AND p.arrivalpoint = prev.departurepoint)
