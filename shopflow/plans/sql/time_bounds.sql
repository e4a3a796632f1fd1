-- Earliest and latest visit start.
SELECT min(in_time) AS min_time, max(in_time) AS max_time FROM visits
