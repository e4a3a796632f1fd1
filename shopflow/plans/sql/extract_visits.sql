-- Visits by walking each device's distinct sightings in order; last visit dropped.
WITH RECURSIVE s AS (
    SELECT DISTINCT mac, time FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL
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
)
SELECT mac, st AS in_time,
       st + 120 * ((l - st + 119) // 120) + 60 AS out_time,
       120 * ((l - st + 119) // 120) + 60 AS stay_time
FROM visit WHERE l < last_t
