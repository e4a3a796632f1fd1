-- Key figures in total and by UTC day, weekday (1 for Monday) and hour of the day.
WITH v AS (SELECT *, in_time - ((in_time % 86400) + 86400) % 86400 AS day FROM visits WHERE in_time IS NOT NULL),
l AS (
  SELECT 'total' AS level, 0 AS value, * FROM v
  UNION ALL SELECT 'day', day, * FROM v
  UNION ALL SELECT 'weekday', (((day // 86400 + 3) % 7) + 7) % 7 + 1, * FROM v
  UNION ALL SELECT 'hour', (in_time - day) // 3600, * FROM v
)
SELECT level, value::BIGINT AS value, count(*)::BIGINT AS visits,
       (count(*) FILTER (WHERE stay_time <= 180))::BIGINT AS jump_num,
       (count(*) FILTER (WHERE stay_time >= 1200))::BIGINT AS deep_num,
       (count(DISTINCT mac) FILTER (WHERE stay_time > 0))::BIGINT AS customers,
       avg(stay_time) AS avg_stay_time
FROM l GROUP BY level, value
