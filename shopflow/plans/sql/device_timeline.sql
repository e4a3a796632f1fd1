-- The placeholder address's sightings in time order, repeats kept.
SELECT (row_number() OVER (ORDER BY time))::BIGINT AS pos, time
FROM probes WHERE mac = '00:00:00:00:00:00' AND time IS NOT NULL
