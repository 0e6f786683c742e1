-- Rows loaded and quarantined per model table: nulls and closed sets first, then
-- references to loaded parents, then keys shared among the rows left.
WITH manufacturer_r AS (SELECT DISTINCT id, phone FROM manufacturers),
manufacturer_a AS (SELECT * FROM manufacturer_r r WHERE r.id IS NOT NULL
    AND r.phone IS NOT NULL),
manufacturer_l AS (SELECT * FROM manufacturer_a WHERE id IN (SELECT id FROM manufacturer_a GROUP BY id HAVING count(*) = 1)),
productionfacility_r AS (SELECT DISTINCT id AS manufacturer, country FROM manufacturers),
productionfacility_a AS (SELECT * FROM productionfacility_r r WHERE r.manufacturer IS NOT NULL
    AND r.country IS NOT NULL
    AND r.manufacturer IN (SELECT id FROM manufacturer_l)),
productionfacility_l AS (SELECT * FROM productionfacility_a WHERE (manufacturer, country) IN (SELECT (manufacturer, country) FROM productionfacility_a GROUP BY manufacturer, country HAVING count(*) = 1)),
vaccine_r AS (SELECT DISTINCT id, name, requireddoses, tempmin, tempmax FROM vaccine_types),
vaccine_a AS (SELECT * FROM vaccine_r r WHERE r.id IS NOT NULL
    AND r.name IS NOT NULL
    AND r.requireddoses IS NOT NULL
    AND r.tempmin IS NOT NULL
    AND r.tempmax IS NOT NULL),
vaccine_l AS (SELECT * FROM vaccine_a WHERE id IN (SELECT id FROM vaccine_a GROUP BY id HAVING count(*) = 1)),
license_r AS (SELECT DISTINCT id AS manufacturer, vaccine FROM manufacturers),
license_a AS (SELECT * FROM license_r r WHERE r.manufacturer IN (SELECT id FROM manufacturer_l)
    AND r.vaccine IS NOT NULL
    AND (r.vaccine IS NULL OR EXISTS (SELECT 1 FROM vaccine_l p WHERE p.id = r.vaccine))),
license_l AS (SELECT * FROM license_a WHERE (manufacturer, vaccine) IN (SELECT (manufacturer, vaccine) FROM license_a GROUP BY manufacturer, vaccine HAVING count(*) = 1)),
vaccinationpoint_r AS (SELECT DISTINCT name, address, phone FROM sites),
vaccinationpoint_a AS (SELECT * FROM vaccinationpoint_r r WHERE r.name IS NOT NULL
    AND r.address IS NOT NULL
    AND r.phone IS NOT NULL),
vaccinationpoint_l AS (SELECT * FROM vaccinationpoint_a WHERE name IN (SELECT name FROM vaccinationpoint_a GROUP BY name HAVING count(*) = 1)),
batch_r AS (SELECT DISTINCT id, vaccine, amount, manufacturer, CAST(productiondate AS DATE) AS productiondate, CAST(expirydate AS DATE) AS expirydate, location FROM batches),
batch_a AS (SELECT * FROM batch_r r WHERE r.id IS NOT NULL
    AND r.vaccine IS NOT NULL
    AND r.amount IS NOT NULL
    AND r.manufacturer IS NOT NULL
    AND r.productiondate IS NOT NULL
    AND r.expirydate IS NOT NULL
    AND (r.vaccine IS NULL OR EXISTS (SELECT 1 FROM vaccine_l p WHERE p.id = r.vaccine))
    AND (r.manufacturer IS NULL OR EXISTS (SELECT 1 FROM manufacturer_l p WHERE p.id = r.manufacturer))
    AND (r.location IS NULL OR EXISTS (SELECT 1 FROM vaccinationpoint_l p WHERE p.name = r.location))),
batch_l AS (SELECT * FROM batch_a WHERE id IN (SELECT id FROM batch_a GROUP BY id HAVING count(*) = 1)),
transportationlog_r AS (SELECT DISTINCT batch, CAST(departuredate AS DATE) AS departuredate, departurepoint, CAST(arrivaldate AS DATE) AS arrivaldate, arrivalpoint FROM transports),
transportationlog_a AS (SELECT * FROM transportationlog_r r WHERE r.batch IS NOT NULL
    AND r.departuredate IS NOT NULL
    AND r.departurepoint IS NOT NULL
    AND r.arrivaldate IS NOT NULL
    AND r.arrivalpoint IS NOT NULL
    AND (r.batch IS NULL OR EXISTS (SELECT 1 FROM batch_l p WHERE p.id = r.batch))
    AND (r.departurepoint IS NULL OR EXISTS (SELECT 1 FROM vaccinationpoint_l p WHERE p.name = r.departurepoint))
    AND (r.arrivalpoint IS NULL OR EXISTS (SELECT 1 FROM vaccinationpoint_l p WHERE p.name = r.arrivalpoint))),
transportationlog_l AS (SELECT * FROM transportationlog_a WHERE (batch, arrivaldate, arrivalpoint) IN (SELECT (batch, arrivaldate, arrivalpoint) FROM transportationlog_a GROUP BY batch, arrivaldate, arrivalpoint HAVING count(*) = 1)),
employee_r AS (SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, phone, role, vaccinationstatus, vaccinationpoint FROM staff),
employee_a AS (SELECT * FROM employee_r r WHERE r.ssno IS NOT NULL
    AND r.name IS NOT NULL
    AND r.birthday IS NOT NULL
    AND r.phone IS NOT NULL
    AND r.role IS NOT NULL
    AND r.vaccinationstatus IS NOT NULL
    AND r.vaccinationpoint IS NOT NULL
    AND r.role IN ('doctor', 'nurse')
    AND (r.vaccinationpoint IS NULL OR EXISTS (SELECT 1 FROM vaccinationpoint_l p WHERE p.name = r.vaccinationpoint))),
employee_l AS (SELECT * FROM employee_a WHERE ssno IN (SELECT ssno FROM employee_a GROUP BY ssno HAVING count(*) = 1)),
shift_r AS (SELECT DISTINCT weekday, employee FROM shifts),
shift_a AS (SELECT * FROM shift_r r WHERE r.weekday IS NOT NULL
    AND r.employee IS NOT NULL
    AND r.weekday IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')
    AND (r.employee IS NULL OR EXISTS (SELECT 1 FROM employee_l p WHERE p.ssno = r.employee))),
shift_l AS (SELECT * FROM shift_a WHERE (weekday, employee) IN (SELECT (weekday, employee) FROM shift_a GROUP BY weekday, employee HAVING count(*) = 1)),
vaccinationevent_r AS (SELECT DISTINCT CAST(date AS DATE) AS date, vaccinationpoint, batch FROM vaccination_events),
vaccinationevent_a AS (SELECT * FROM vaccinationevent_r r WHERE r.date IS NOT NULL
    AND r.vaccinationpoint IS NOT NULL
    AND r.batch IS NOT NULL
    AND (r.vaccinationpoint IS NULL OR EXISTS (SELECT 1 FROM vaccinationpoint_l p WHERE p.name = r.vaccinationpoint))
    AND (r.batch IS NULL OR EXISTS (SELECT 1 FROM batch_l p WHERE p.id = r.batch))),
vaccinationevent_l AS (SELECT * FROM vaccinationevent_a WHERE (date, vaccinationpoint) IN (SELECT (date, vaccinationpoint) FROM vaccinationevent_a GROUP BY date, vaccinationpoint HAVING count(*) = 1)),
patient_r AS (SELECT DISTINCT ssno, name, CAST(birthday AS DATE) AS birthday, gender FROM patients),
patient_a AS (SELECT * FROM patient_r r WHERE r.ssno IS NOT NULL
    AND r.name IS NOT NULL
    AND r.birthday IS NOT NULL
    AND r.gender IS NOT NULL
    AND r.gender IN ('F', 'M', 'O')),
patient_l AS (SELECT * FROM patient_a WHERE ssno IN (SELECT ssno FROM patient_a GROUP BY ssno HAVING count(*) = 1)),
vaccinationappointment_r AS (SELECT DISTINCT patient, CAST(date AS DATE) AS date, vaccinationpoint FROM appointments),
vaccinationappointment_a AS (SELECT * FROM vaccinationappointment_r r WHERE r.patient IS NOT NULL
    AND r.date IS NOT NULL
    AND r.vaccinationpoint IS NOT NULL
    AND (r.patient IS NULL OR EXISTS (SELECT 1 FROM patient_l p WHERE p.ssno = r.patient))
    AND (r.date IS NULL OR r.vaccinationpoint IS NULL OR EXISTS (SELECT 1 FROM vaccinationevent_l p WHERE p.date = r.date AND p.vaccinationpoint = r.vaccinationpoint))),
vaccinationappointment_l AS (SELECT * FROM vaccinationappointment_a WHERE (patient, date, vaccinationpoint) IN (SELECT (patient, date, vaccinationpoint) FROM vaccinationappointment_a GROUP BY patient, date, vaccinationpoint HAVING count(*) = 1)),
symptom_r AS (SELECT DISTINCT name, criticality FROM symptoms),
symptom_a AS (SELECT * FROM symptom_r r WHERE r.name IS NOT NULL
    AND r.criticality IS NOT NULL),
symptom_l AS (SELECT * FROM symptom_a WHERE name IN (SELECT name FROM symptom_a GROUP BY name HAVING count(*) = 1)),
diagnosis_r AS (SELECT DISTINCT patient, symptom, CAST(date AS DATE) AS date FROM diagnoses),
diagnosis_a AS (SELECT * FROM diagnosis_r r WHERE r.patient IS NOT NULL
    AND r.symptom IS NOT NULL
    AND r.date IS NOT NULL
    AND (r.patient IS NULL OR EXISTS (SELECT 1 FROM patient_l p WHERE p.ssno = r.patient))
    AND (r.symptom IS NULL OR EXISTS (SELECT 1 FROM symptom_l p WHERE p.name = r.symptom))),
diagnosis_l AS (SELECT * FROM diagnosis_a WHERE (patient, symptom, date) IN (SELECT (patient, symptom, date) FROM diagnosis_a GROUP BY patient, symptom, date HAVING count(*) = 1))
SELECT 'manufacturer' AS "table", (SELECT count(*) FROM manufacturer_l) AS loaded, (SELECT count(*) FROM manufacturer_r) - (SELECT count(*) FROM manufacturer_l) AS quarantined
UNION ALL
SELECT 'productionfacility' AS "table", (SELECT count(*) FROM productionfacility_l) AS loaded, (SELECT count(*) FROM productionfacility_r) - (SELECT count(*) FROM productionfacility_l) AS quarantined
UNION ALL
SELECT 'vaccine' AS "table", (SELECT count(*) FROM vaccine_l) AS loaded, (SELECT count(*) FROM vaccine_r) - (SELECT count(*) FROM vaccine_l) AS quarantined
UNION ALL
SELECT 'license' AS "table", (SELECT count(*) FROM license_l) AS loaded, (SELECT count(*) FROM license_r) - (SELECT count(*) FROM license_l) AS quarantined
UNION ALL
SELECT 'vaccinationpoint' AS "table", (SELECT count(*) FROM vaccinationpoint_l) AS loaded, (SELECT count(*) FROM vaccinationpoint_r) - (SELECT count(*) FROM vaccinationpoint_l) AS quarantined
UNION ALL
SELECT 'batch' AS "table", (SELECT count(*) FROM batch_l) AS loaded, (SELECT count(*) FROM batch_r) - (SELECT count(*) FROM batch_l) AS quarantined
UNION ALL
SELECT 'transportationlog' AS "table", (SELECT count(*) FROM transportationlog_l) AS loaded, (SELECT count(*) FROM transportationlog_r) - (SELECT count(*) FROM transportationlog_l) AS quarantined
UNION ALL
SELECT 'employee' AS "table", (SELECT count(*) FROM employee_l) AS loaded, (SELECT count(*) FROM employee_r) - (SELECT count(*) FROM employee_l) AS quarantined
UNION ALL
SELECT 'shift' AS "table", (SELECT count(*) FROM shift_l) AS loaded, (SELECT count(*) FROM shift_r) - (SELECT count(*) FROM shift_l) AS quarantined
UNION ALL
SELECT 'vaccinationevent' AS "table", (SELECT count(*) FROM vaccinationevent_l) AS loaded, (SELECT count(*) FROM vaccinationevent_r) - (SELECT count(*) FROM vaccinationevent_l) AS quarantined
UNION ALL
SELECT 'patient' AS "table", (SELECT count(*) FROM patient_l) AS loaded, (SELECT count(*) FROM patient_r) - (SELECT count(*) FROM patient_l) AS quarantined
UNION ALL
SELECT 'vaccinationappointment' AS "table", (SELECT count(*) FROM vaccinationappointment_l) AS loaded, (SELECT count(*) FROM vaccinationappointment_r) - (SELECT count(*) FROM vaccinationappointment_l) AS quarantined
UNION ALL
SELECT 'symptom' AS "table", (SELECT count(*) FROM symptom_l) AS loaded, (SELECT count(*) FROM symptom_r) - (SELECT count(*) FROM symptom_l) AS quarantined
UNION ALL
SELECT 'diagnosis' AS "table", (SELECT count(*) FROM diagnosis_l) AS loaded, (SELECT count(*) FROM diagnosis_r) - (SELECT count(*) FROM diagnosis_l) AS quarantined
