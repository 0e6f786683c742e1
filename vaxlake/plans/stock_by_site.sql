-- Batch amounts per location and vaccine name, with the location's total.
WITH g AS (
    SELECT b.location, v.name AS vaccine, CAST(sum(b.amount) AS BIGINT) AS vaccine_total
    FROM batches b JOIN vaccine_types v ON v.id = b.vaccine
    GROUP BY b.location, v.name
)
SELECT g.location, g.vaccine, g.vaccine_total,
  (SELECT CAST(sum(h.vaccine_total) AS BIGINT) FROM g h
   WHERE h.location IS NOT DISTINCT FROM g.location) AS location_total
FROM g
