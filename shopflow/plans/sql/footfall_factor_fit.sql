-- Least-squares factor from passers-by to arrivals over minutes with both.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 60) AS s(t)),
a AS (SELECT g.t AS time, count(*) AS num FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 60 GROUP BY g.t),
f AS (SELECT time, max(num) AS m FROM footfall WHERE num IS NOT NULL GROUP BY time),
p AS (SELECT a.num, f.m FROM a JOIN f ON f.time = a.time),
fit AS (SELECT sum(num * m)::DOUBLE / sum(num * num) AS factor, count(*)::BIGINT AS minutes FROM p)
SELECT factor, minutes FROM fit
