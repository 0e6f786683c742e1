-- Raw rows rewritten when vaccine V01 becomes V10.
SELECT 'vaccine_types' AS "table", count(*) AS rows_changed FROM vaccine_types WHERE id = 'V01'
UNION ALL
SELECT 'manufacturers', count(*) FROM manufacturers WHERE vaccine = 'V01'
UNION ALL
SELECT 'batches', count(*) FROM batches WHERE vaccine = 'V01'
