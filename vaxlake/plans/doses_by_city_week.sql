-- Distinct doses at known sites per upper-cased city and Monday-starting week.
WITH doses AS (
    SELECT DISTINCT patient, CAST(date AS DATE) AS d, vaccinationpoint FROM appointments
)
SELECT CASE WHEN strpos(s.address, ',') > 0
            THEN upper(regexp_replace(regexp_extract(s.address, '.*,(.*)$', 1), '^\s+|\s+$', '', 'g'))
       END AS city,
       CAST(date_trunc('week', doses.d) AS DATE) AS week, count(*) AS doses
FROM doses JOIN sites s ON s.name = doses.vaccinationpoint
GROUP BY 1, 2
