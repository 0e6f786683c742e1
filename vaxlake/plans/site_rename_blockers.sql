-- Rows per site that refuse a rename of the site.
SELECT s.name AS vaccinationpoint, 'batches' AS "table", count(*) AS rows
FROM sites s JOIN batches b ON b.location = s.name GROUP BY s.name
UNION ALL
SELECT s.name, 'staff', count(*) FROM sites s JOIN staff e ON e.vaccinationpoint = s.name
GROUP BY s.name
UNION ALL
SELECT s.name, 'appointments', count(*) FROM sites s JOIN appointments a
  ON a.vaccinationpoint = s.name
WHERE EXISTS (SELECT 1 FROM vaccination_events e WHERE e.vaccinationpoint = s.name
              AND CAST(e.date AS DATE) = CAST(a.date AS DATE))
GROUP BY s.name
