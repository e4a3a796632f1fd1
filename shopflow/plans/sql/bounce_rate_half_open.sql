-- Visits, bounces and their rounded ratio per half-open five minutes.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 300) AS s(t)),
c AS (SELECT g.t AS time, count(*) FILTER (WHERE v.stay_time <= 180) AS j, count(*) AS n
      FROM g JOIN v ON v.in_time >= g.t AND v.in_time < g.t + 300 GROUP BY g.t)
SELECT time, ((j * 200 + n) // (2 * n))::DOUBLE / 100 AS jump_rate, j::BIGINT AS jump_num, n::BIGINT AS visit_num FROM c
