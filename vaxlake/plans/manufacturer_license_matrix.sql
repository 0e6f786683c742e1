-- License flags per manufacturer for the six catalogue vaccines, and country count.
SELECT id,
  bool_or(coalesce(vaccine = 'V01', false)) AS v01, bool_or(coalesce(vaccine = 'V02', false)) AS v02,
  bool_or(coalesce(vaccine = 'V03', false)) AS v03, bool_or(coalesce(vaccine = 'V04', false)) AS v04,
  bool_or(coalesce(vaccine = 'V05', false)) AS v05, bool_or(coalesce(vaccine = 'V06', false)) AS v06,
  count(DISTINCT country) AS countries
FROM manufacturers GROUP BY id
