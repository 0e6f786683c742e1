-- Shortest chain of shared (site, day) visits in May 2021 from the index patient.
WITH RECURSIVE v AS (
    SELECT DISTINCT patient, vaccinationpoint, CAST(date AS DATE) AS d FROM appointments
    WHERE CAST(date AS DATE) BETWEEN DATE '2021-05-01' AND DATE '2021-05-31'
), edges AS (
    SELECT DISTINCT a.patient AS src, b.patient AS dst
    FROM v a JOIN v b ON a.vaccinationpoint = b.vaccinationpoint AND a.d = b.d
), walk(patient, hop) AS (
    SELECT min(patient), 0 FROM appointments WHERE CAST(date AS DATE) = DATE '2021-05-10'
    UNION
    SELECT e.dst, w.hop + 1 FROM walk w JOIN edges e ON e.src = w.patient WHERE w.hop < 3
)
SELECT patient, CAST(min(hop) AS INTEGER) AS hop FROM walk
WHERE patient IS NOT NULL GROUP BY patient
