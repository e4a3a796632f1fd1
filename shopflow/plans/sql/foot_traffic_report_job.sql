-- Daily summary of the visits extracted from the valid log lines.
WITH RECURSIVE s AS (
    SELECT DISTINCT mac, time FROM (SELECT CASE WHEN json_valid(line) THEN json_extract_string(line, '$.mac') END AS mac,
            CASE WHEN json_valid(line) THEN TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) END AS time
     FROM probe_log WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT'
      AND json_type(line, '$.mac') = 'VARCHAR'
      AND (
          (json_type(line, '$.time') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL)
          OR (json_type(line, '$.time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.time'), '-?[0-9]+')
              AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL)
      ) ELSE false END) WHERE mac IS NOT NULL AND time IS NOT NULL
),
n AS (
    SELECT mac, time,
           row_number() OVER (PARTITION BY mac ORDER BY time) AS i,
           min(time) OVER (PARTITION BY mac) AS first_t,
           max(time) OVER (PARTITION BY mac) AS last_t
    FROM s
),
walk(mac, i, time, st) AS (
    SELECT mac, i, time, time FROM n WHERE i = 1
    UNION ALL
    SELECT n.mac, n.i, n.time,
           CASE WHEN (n.time - w.st + 119) // 120 > (w.time - w.st + 119) // 120 + 1
                THEN n.time ELSE w.st END
    FROM walk AS w JOIN n ON n.mac = w.mac AND n.i = w.i + 1
),
visit AS (
    SELECT w.mac, w.st, max(w.time) AS l, any_value(n.first_t) AS first_t, any_value(n.last_t) AS last_t
    FROM walk AS w JOIN n ON n.mac = w.mac AND n.i = w.i
    GROUP BY w.mac, w.st
),
log_visits AS (
SELECT mac, st AS in_time,
       st + 120 * ((l - st + 119) // 120) + 60 AS out_time,
       120 * ((l - st + 119) // 120) + 60 AS stay_time
FROM visit WHERE l < last_t
),
v AS (SELECT * FROM log_visits WHERE in_time IS NOT NULL),
b AS (SELECT min(in_time) AS t0, max(in_time) AS t1 FROM v),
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
