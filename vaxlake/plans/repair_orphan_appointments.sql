-- Doses without an event of their day and site, with the nearest event within two days if it is the only one.
WITH ev AS (
    SELECT DISTINCT CAST(date AS DATE) AS d, vaccinationpoint AS site FROM vaccination_events
), orphan AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint AS site FROM appointments a
    WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.d = CAST(a.date AS DATE) AND ev.site = a.vaccinationpoint)
), near AS (
    SELECT o.patient, o.d, o.site, ev.d AS event_date, ev.site AS event_site,
           rank() OVER (PARTITION BY o.patient, o.d, o.site ORDER BY abs(ev.d - o.d)) AS r
    FROM orphan o JOIN ev ON lower(trim(ev.site)) = lower(trim(o.site)) AND abs(ev.d - o.d) <= 2
)
SELECT o.patient, o.d AS date, o.site AS vaccinationpoint, count(near.d) AS candidates,
       CASE WHEN count(near.d) = 1 THEN min(near.event_date) END AS event_date,
       CASE WHEN count(near.d) = 1 THEN min(near.event_site) END AS event_vaccinationpoint
FROM orphan o LEFT JOIN near ON near.r = 1 AND near.patient IS NOT DISTINCT FROM o.patient
     AND near.d = o.d AND near.site = o.site
GROUP BY o.patient, o.d, o.site
