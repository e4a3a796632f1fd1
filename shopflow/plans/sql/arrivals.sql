-- Visits starting in each closed one-minute bucket.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 60) AS s(t))
SELECT g.t AS time, count(*)::BIGINT AS num FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 60 GROUP BY g.t
