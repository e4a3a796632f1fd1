-- Arrivals per closed minute over the measured passers-by at the same time.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 60) AS s(t)),
a AS (SELECT g.t AS time, count(*) AS num FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 60 GROUP BY g.t),
f AS (SELECT time, max(num) AS m FROM footfall WHERE num IS NOT NULL GROUP BY time)
SELECT a.time, a.num::BIGINT AS num,
       CASE WHEN f.m IS NULL OR f.m = 0 THEN NULL ELSE ((a.num * 200 + f.m) // (2 * f.m))::DOUBLE / 100 END AS in_rate
FROM a LEFT JOIN f ON f.time = a.time
