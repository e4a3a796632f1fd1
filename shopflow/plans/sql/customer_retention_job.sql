WITH t AS (SELECT min(in_time) AS t0 FROM visits),
seen AS (
  SELECT DISTINCT mac, (in_time - t0) // 604800 AS week FROM visits, t WHERE in_time IS NOT NULL AND stay_time > 0
),
cohorts AS (SELECT mac, min(week) AS first FROM seen GROUP BY mac),
sizes AS (SELECT first, count(*) AS n FROM cohorts GROUP BY first)
SELECT t0 + first * 604800 AS cohort, week - first AS weeks_later, count(*) AS customers,
  ((200 * count(*) + n) // (2 * n)) / 100 AS rate
FROM seen JOIN cohorts USING (mac) JOIN sizes USING (first), t
GROUP BY t0, first, week, n
