-- Per device, its first sighting strictly after 2025-03-17 00:00:00 UTC.
SELECT mac, min(time) AS next_time FROM probes
WHERE mac IS NOT NULL AND time IS NOT NULL AND time > 1742169600 GROUP BY mac
