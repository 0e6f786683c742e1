-- Batches whose (manufacturer, vaccine) pair has no manufacturers row.
SELECT b.id, b.vaccine, b.manufacturer FROM batches b
WHERE NOT EXISTS (SELECT 1 FROM manufacturers m
                  WHERE m.id = b.manufacturer AND m.vaccine = b.vaccine)
