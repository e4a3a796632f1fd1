-- Departure times of the first and the last visit by arrival.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL AND out_time IS NOT NULL)
SELECT (SELECT out_time FROM v ORDER BY in_time, out_time LIMIT 1) AS t0,
           (SELECT out_time FROM v ORDER BY in_time DESC, out_time DESC LIMIT 1) AS t1
