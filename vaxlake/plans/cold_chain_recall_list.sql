WITH bad AS (
  SELECT r.batch, CAST(min(r.readat) AS date) AS spoilt_on
  FROM temperature_readings r
  JOIN transports t ON t.batch = r.batch AND t.departuredate = r.departuredate
  JOIN batches b ON b.id = r.batch
  JOIN vaccine_types v ON v.id = b.vaccine
  WHERE NOT isnan(r.temperature) AND (r.temperature < v.tempmin OR r.temperature > v.tempmax)
  GROUP BY r.batch
), records AS (
  SELECT DISTINCT a.patient, CAST(a.date AS date) AS date, a.vaccinationpoint, e.batch, b.vaccine,
         bad.spoilt_on, coalesce(bad.spoilt_on <= CAST(a.date AS date), false) AS affected
  FROM appointments a
  JOIN vaccination_events e ON e.vaccinationpoint = a.vaccinationpoint AND CAST(e.date AS date) = CAST(a.date AS date)
  JOIN batches b ON b.id = e.batch
  JOIN vaccine_types v ON v.id = b.vaccine
  LEFT JOIN bad ON bad.batch = e.batch
)
SELECT r.patient, r.date, r.vaccinationpoint, r.batch, r.vaccine, r.spoilt_on,
       EXISTS (SELECT 1 FROM records s WHERE s.patient = r.patient AND NOT s.affected AND s.date > r.date) AS sound_dose_later
FROM records r WHERE r.affected
