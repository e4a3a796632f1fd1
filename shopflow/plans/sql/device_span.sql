-- First and last sighting and sighting count per device.
SELECT mac, min(time) AS first_seen, max(time) AS last_seen, count(*)::BIGINT AS sightings
FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL GROUP BY mac
