-- Consecutive counted times of the footfall series more than two minutes apart.
WITH t AS (SELECT DISTINCT time FROM footfall WHERE num IS NOT NULL AND time IS NOT NULL),
p AS (SELECT time, lag(time) OVER (ORDER BY time) AS prev FROM t)
SELECT prev AS start, time AS "end", ((time - prev) // 60 - 1)::BIGINT AS missing_minutes
FROM p WHERE time - prev > 120
