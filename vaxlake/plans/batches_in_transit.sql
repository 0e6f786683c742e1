-- Rows at each batch's greatest departure time that have not arrived.
SELECT DISTINCT t.batch, t.departuredate, t.departurepoint FROM transports t
WHERE t.arrivaldate IS NULL
  AND t.departuredate = (SELECT max(u.departuredate) FROM transports u WHERE u.batch = t.batch)
