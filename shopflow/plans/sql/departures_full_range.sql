-- Visits ending in each closed five-minute bucket over the full departure range.
WITH v AS (SELECT * FROM visits WHERE out_time IS NOT NULL),
b AS (SELECT min(out_time) AS t0, max(out_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 300) AS s(t))
SELECT g.t AS time, count(*)::BIGINT AS num FROM g JOIN v ON v.out_time BETWEEN g.t AND g.t + 300 GROUP BY g.t
