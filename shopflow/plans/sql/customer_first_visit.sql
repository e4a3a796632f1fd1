-- Per customer, its first counted visit and the day bucket it is new in.
WITH b AS (SELECT min(in_time) AS t0 FROM visits WHERE in_time IS NOT NULL),
c AS (SELECT mac, min(in_time) AS f FROM visits WHERE in_time IS NOT NULL AND stay_time > 0 GROUP BY mac)
SELECT c.mac, c.f AS first_in_time,
       b.t0 + 86400 * greatest(0, CAST(ceil((c.f - b.t0) / 86400.0) AS BIGINT) - 1) AS new_day
FROM c, b
