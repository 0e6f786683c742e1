SELECT r.batch, r.departuredate, v.id AS vaccine, count(*) AS readings,
       count(*) FILTER (WHERE r.temperature < v.tempmin OR r.temperature > v.tempmax) AS outside,
       min(r.temperature) AS lowest, max(r.temperature) AS highest,
       min(r.readat) FILTER (WHERE r.temperature < v.tempmin OR r.temperature > v.tempmax) AS first_outside
FROM (SELECT DISTINCT batch, departuredate, readat, temperature FROM temperature_readings
      WHERE temperature IS NOT NULL AND NOT isnan(temperature)) r
JOIN (SELECT DISTINCT batch, departuredate FROM transports) t USING (batch, departuredate)
JOIN batches b ON b.id = r.batch
JOIN vaccine_types v ON v.id = b.vaccine
GROUP BY r.batch, r.departuredate, v.id
HAVING outside > 0
