-- Distinct (mac, time) sightings with both keys present.
SELECT DISTINCT mac, time FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL
