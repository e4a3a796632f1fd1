-- Each visit with every closed five-minute bucket that holds its start.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 300) AS s(t))
SELECT v.mac, v.in_time, v.out_time, v.stay_time, g.t AS time
FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 300
