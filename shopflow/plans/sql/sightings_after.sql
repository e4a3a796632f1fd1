-- Per device, sightings strictly after 2025-03-17 00:00:00 UTC.
SELECT mac, (count(*) FILTER (WHERE time > 1742169600))::BIGINT AS num
FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL GROUP BY mac
