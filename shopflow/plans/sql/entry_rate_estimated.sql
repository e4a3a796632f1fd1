-- Arrivals per closed minute over footfall estimated as arrivals times 4 + (time div 60) mod 7.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 60) AS s(t)),
a AS (SELECT g.t AS time, count(*) AS num FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 60 GROUP BY g.t)
SELECT a.time, a.num::BIGINT AS num, ((a.num * 200 + (a.num * (4 + ((a.time // 60) % 7)))) // (2 * (a.num * (4 + ((a.time // 60) % 7)))))::DOUBLE / 100 AS in_rate FROM a
