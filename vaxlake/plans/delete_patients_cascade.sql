-- Raw rows removed when erasing patients whose ssno ends in 'Z'.
SELECT 'patients' AS "table", count(*) AS rows_removed FROM patients WHERE ssno LIKE '%Z'
UNION ALL
SELECT 'appointments', count(*) FROM appointments
WHERE patient IN (SELECT ssno FROM patients WHERE ssno LIKE '%Z')
UNION ALL
SELECT 'diagnoses', count(*) FROM diagnoses
WHERE patient IN (SELECT ssno FROM patients WHERE ssno LIKE '%Z')
