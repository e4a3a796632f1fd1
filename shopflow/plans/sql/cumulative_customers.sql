-- Distinct customers with a counted visit up to the end of each closed day.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 86400) AS s(t)),
vb AS (SELECT g.t AS time, v.* FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 86400),
days AS (SELECT DISTINCT time FROM vb),
c AS (SELECT mac, min(in_time) AS f FROM v WHERE stay_time > 0 GROUP BY mac),
cum AS (SELECT days.time, (SELECT count(*) FROM c WHERE c.f <= days.time + 86400) AS cumulative FROM days),
act AS (SELECT time, count(DISTINCT mac) FILTER (WHERE stay_time > 0) AS active FROM vb GROUP BY time),
step AS (SELECT time, cumulative, cumulative - coalesce(lag(cumulative) OVER (ORDER BY time), 0) AS new_num FROM cum)
SELECT time, cumulative::BIGINT AS cumulative FROM step
