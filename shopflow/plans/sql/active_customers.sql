-- Distinct customers per closed day.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 86400) AS s(t))
SELECT g.t AS time, (count(DISTINCT v.mac) FILTER (WHERE v.stay_time > 0))::BIGINT AS customers
FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 86400 GROUP BY g.t
