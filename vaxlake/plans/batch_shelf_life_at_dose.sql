-- Days of shelf life left at each dose record, summarised per vaccine id and site.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint, batch FROM vaccination_events
), rec AS (
    SELECT doses.d, doses.vaccinationpoint, v.id AS vaccine,
           date_diff('day', doses.d, CAST(b.expirydate AS DATE)) AS days_left
    FROM (SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint
          FROM appointments) doses
    JOIN ev ON ev.d = doses.d AND ev.vaccinationpoint = doses.vaccinationpoint
    JOIN batches b ON b.id = ev.batch JOIN vaccine_types v ON v.id = b.vaccine
)
SELECT vaccine, vaccinationpoint, count(*) AS doses,
       CAST(min(days_left) AS INTEGER) AS min_days_left, avg(days_left) AS mean_days_left,
       count(*) FILTER (WHERE days_left BETWEEN 0 AND 30) AS doses_near_expiry,
       count(*) FILTER (WHERE days_left < 0) AS doses_after_expiry
FROM rec GROUP BY vaccine, vaccinationpoint
