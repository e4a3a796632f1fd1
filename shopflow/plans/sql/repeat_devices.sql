-- Devices seen at two or more distinct instants.
SELECT mac FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL
GROUP BY mac HAVING min(time) < max(time)
