-- Key values of each model table held by two or more distinct rows.
SELECT 'manufacturer' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT id, phone FROM manufacturers) r
WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'productionfacility' AS "table", CAST(id AS VARCHAR) || '|' || CAST(country AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT id, country FROM manufacturers) r
WHERE id IS NOT NULL AND country IS NOT NULL
GROUP BY id, country HAVING count(*) > 1
UNION ALL
SELECT 'vaccine' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT * FROM vaccine_types) r
WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'license' AS "table", CAST(id AS VARCHAR) || '|' || CAST(vaccine AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT id, vaccine FROM manufacturers) r
WHERE id IS NOT NULL AND vaccine IS NOT NULL
GROUP BY id, vaccine HAVING count(*) > 1
UNION ALL
SELECT 'vaccinationpoint' AS "table", CAST(name AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT * FROM sites) r
WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'batch' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT id, vaccine, amount, manufacturer, CAST(productiondate AS DATE) AS productiondate, CAST(expirydate AS DATE) AS expirydate, location FROM batches) r
WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'transportationlog' AS "table", CAST(batch AS VARCHAR) || '|' || CAST(arrivaldate AS VARCHAR) || '|' || CAST(arrivalpoint AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT batch, CAST(departuredate AS DATE) AS departuredate, departurepoint, CAST(arrivaldate AS DATE) AS arrivaldate, arrivalpoint FROM transports) r
WHERE batch IS NOT NULL AND arrivaldate IS NOT NULL AND arrivalpoint IS NOT NULL
GROUP BY batch, arrivaldate, arrivalpoint HAVING count(*) > 1
UNION ALL
SELECT 'employee' AS "table", CAST(ssno AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, phone, role, vaccinationstatus, vaccinationpoint FROM staff) r
WHERE ssno IS NOT NULL
GROUP BY ssno HAVING count(*) > 1
UNION ALL
SELECT 'shift' AS "table", CAST(weekday AS VARCHAR) || '|' || CAST(employee AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT weekday, employee FROM shifts) r
WHERE weekday IS NOT NULL AND employee IS NOT NULL
GROUP BY weekday, employee HAVING count(*) > 1
UNION ALL
SELECT 'vaccinationevent' AS "table", CAST(date AS VARCHAR) || '|' || CAST(vaccinationpoint AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT CAST(date AS DATE) AS date, vaccinationpoint, batch FROM vaccination_events) r
WHERE date IS NOT NULL AND vaccinationpoint IS NOT NULL
GROUP BY date, vaccinationpoint HAVING count(*) > 1
UNION ALL
SELECT 'patient' AS "table", CAST(ssno AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, gender FROM patients) r
WHERE ssno IS NOT NULL
GROUP BY ssno HAVING count(*) > 1
UNION ALL
SELECT 'vaccinationappointment' AS "table", CAST(patient AS VARCHAR) || '|' || CAST(date AS VARCHAR) || '|' || CAST(vaccinationpoint AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS date, vaccinationpoint FROM appointments) r
WHERE patient IS NOT NULL AND date IS NOT NULL AND vaccinationpoint IS NOT NULL
GROUP BY patient, date, vaccinationpoint HAVING count(*) > 1
UNION ALL
SELECT 'symptom' AS "table", CAST(name AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT * FROM symptoms) r
WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'diagnosis' AS "table", CAST(patient AS VARCHAR) || '|' || CAST(symptom AS VARCHAR) || '|' || CAST(date AS VARCHAR) AS key, count(*) AS rows
FROM (SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS date FROM diagnoses) r
WHERE patient IS NOT NULL AND symptom IS NOT NULL AND date IS NOT NULL
GROUP BY patient, symptom, date HAVING count(*) > 1
