-- Per closed calendar day from UTC midnight: rates, mean stay, customers, visits.
WITH v AS (SELECT * FROM visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) - (min(in_time) % 86400) AS t0, max(in_time) AS t1 FROM v),
g AS (SELECT s.t FROM b, generate_series(b.t0, b.t1, 86400) AS s(t)),
vb AS (SELECT g.t AS time, v.* FROM g JOIN v ON v.in_time BETWEEN g.t AND g.t + 86400),
c AS (SELECT mac, min(in_time) AS f FROM v WHERE stay_time > 0 GROUP BY mac),
newc AS (SELECT b.t0 + 86400 * greatest(0, CAST(ceil((c.f - b.t0) / 86400.0) AS BIGINT) - 1) AS time, count(*) AS new_num FROM c, b GROUP BY 1),
agg AS (
    SELECT time, count(*) AS n,
           count(*) FILTER (WHERE stay_time <= 180) AS j,
           count(*) FILTER (WHERE stay_time >= 1200) AS d,
           avg(stay_time) AS a,
           count(DISTINCT mac) FILTER (WHERE stay_time > 0) AS active
    FROM vb GROUP BY time
)
SELECT agg.time, ((j * 200 + n) // (2 * n))::DOUBLE / 100 AS jump_out_rate, ((d * 200 + n) // (2 * n))::DOUBLE / 100 AS deep_in_rate,
       a AS avg_stay_time, coalesce(new_num, 0)::BIGINT AS new_num,
       (active - coalesce(new_num, 0))::BIGINT AS old_num, n::BIGINT AS customer_num
FROM agg LEFT JOIN newc ON newc.time = agg.time
