-- Visits ending in each half-open five-minute bucket, bounded by the first and last arrivals' departures.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL AND out_time IS NOT NULL),
b AS (SELECT (SELECT out_time FROM v ORDER BY in_time, out_time LIMIT 1) AS t0,
           (SELECT out_time FROM v ORDER BY in_time DESC, out_time DESC LIMIT 1) AS t1),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 300) AS s(t))
SELECT g.t AS time, count(*)::BIGINT AS num FROM g JOIN v ON v.out_time >= g.t AND v.out_time < g.t + 300 GROUP BY g.t
