-- The three five-minute arrival buckets with the most visits in each day, ties to the earlier bucket.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 300) AS s(t)),
a AS (SELECT g.t AS time, count(*) AS num FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 300 GROUP BY g.t),
d AS (SELECT b.t0 + 86400 * ((a.time - b.t0) // 86400) AS day, a.time, a.num FROM a, b),
r AS (SELECT day, time, num, row_number() OVER (PARTITION BY day ORDER BY num DESC, time) AS rank FROM d)
SELECT day, time, num::BIGINT AS num, rank::BIGINT AS rank FROM r WHERE rank <= 3
