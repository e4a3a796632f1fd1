-- Distinct customers of each closed day and the six days before it.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 86400) AS s(t)),
held AS (SELECT g.t FROM g WHERE EXISTS (SELECT 1 FROM v WHERE v.in_time BETWEEN g.t AND g.t + 86400))
SELECT held.t AS time, (count(DISTINCT v.mac) FILTER (WHERE v.stay_time > 0))::BIGINT AS customers
FROM held JOIN v ON v.in_time BETWEEN held.t - 6 * 86400 AND held.t + 86400 GROUP BY held.t
