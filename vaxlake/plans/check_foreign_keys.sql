-- Non-null references with no parent row, per reference and key value.
SELECT 'manufacturers.vaccine->vaccine_types' AS edge, c.vaccine AS key, count(*) AS rows FROM manufacturers c
WHERE c.vaccine IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM vaccine_types) p WHERE p.id = c.vaccine)
GROUP BY c.vaccine
UNION ALL
SELECT 'batches.vaccine->vaccine_types' AS edge, c.vaccine AS key, count(*) AS rows FROM batches c
WHERE c.vaccine IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM vaccine_types) p WHERE p.id = c.vaccine)
GROUP BY c.vaccine
UNION ALL
SELECT 'batches.manufacturer->manufacturers' AS edge, c.manufacturer AS key, count(*) AS rows FROM batches c
WHERE c.manufacturer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM manufacturers) p WHERE p.id = c.manufacturer)
GROUP BY c.manufacturer
UNION ALL
SELECT 'batches.location->sites' AS edge, c.location AS key, count(*) AS rows FROM batches c
WHERE c.location IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT name FROM sites) p WHERE p.name = c.location)
GROUP BY c.location
UNION ALL
SELECT 'transports.batch->batches' AS edge, c.batch AS key, count(*) AS rows FROM transports c
WHERE c.batch IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM batches) p WHERE p.id = c.batch)
GROUP BY c.batch
UNION ALL
SELECT 'transports.departurepoint->sites' AS edge, c.departurepoint AS key, count(*) AS rows FROM transports c
WHERE c.departurepoint IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT name FROM sites) p WHERE p.name = c.departurepoint)
GROUP BY c.departurepoint
UNION ALL
SELECT 'transports.arrivalpoint->sites' AS edge, c.arrivalpoint AS key, count(*) AS rows FROM transports c
WHERE c.arrivalpoint IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT name FROM sites) p WHERE p.name = c.arrivalpoint)
GROUP BY c.arrivalpoint
UNION ALL
SELECT 'staff.vaccinationpoint->sites' AS edge, c.vaccinationpoint AS key, count(*) AS rows FROM staff c
WHERE c.vaccinationpoint IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT name FROM sites) p WHERE p.name = c.vaccinationpoint)
GROUP BY c.vaccinationpoint
UNION ALL
SELECT 'shifts.employee->staff' AS edge, c.employee AS key, count(*) AS rows FROM shifts c
WHERE c.employee IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT ssno FROM staff) p WHERE p.ssno = c.employee)
GROUP BY c.employee
UNION ALL
SELECT 'vaccination_events.vaccinationpoint->sites' AS edge, c.vaccinationpoint AS key, count(*) AS rows FROM vaccination_events c
WHERE c.vaccinationpoint IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT name FROM sites) p WHERE p.name = c.vaccinationpoint)
GROUP BY c.vaccinationpoint
UNION ALL
SELECT 'vaccination_events.batch->batches' AS edge, c.batch AS key, count(*) AS rows FROM vaccination_events c
WHERE c.batch IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM batches) p WHERE p.id = c.batch)
GROUP BY c.batch
UNION ALL
SELECT 'appointments.patient->patients' AS edge, c.patient AS key, count(*) AS rows FROM appointments c
WHERE c.patient IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT ssno FROM patients) p WHERE p.ssno = c.patient)
GROUP BY c.patient
UNION ALL
SELECT 'diagnoses.patient->patients' AS edge, c.patient AS key, count(*) AS rows FROM diagnoses c
WHERE c.patient IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT ssno FROM patients) p WHERE p.ssno = c.patient)
GROUP BY c.patient
UNION ALL
SELECT 'diagnoses.symptom->symptoms' AS edge, c.symptom AS key, count(*) AS rows FROM diagnoses c
WHERE c.symptom IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT name FROM symptoms) p WHERE p.name = c.symptom)
GROUP BY c.symptom
UNION ALL
SELECT 'appointments.date+vaccinationpoint->vaccination_events' AS edge,
  strftime(CAST(a.date AS DATE), '%Y-%m-%d') || '|' || a.vaccinationpoint AS key, count(*) AS rows
FROM appointments a
WHERE NOT EXISTS (SELECT 1 FROM vaccination_events e WHERE CAST(e.date AS DATE) = CAST(a.date AS DATE)
                  AND e.vaccinationpoint = a.vaccinationpoint)
GROUP BY 2
