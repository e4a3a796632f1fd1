-- All pairs of devices with a common five-minute cell, counted cell by cell.
WITH c AS (SELECT DISTINCT mac, floor(time / 300)::BIGINT AS cell FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL),
n AS (SELECT mac, count(*) AS size FROM c GROUP BY mac),
s AS (SELECT a.mac AS mac_a, b.mac AS mac_b, count(*)::BIGINT AS shared, count(DISTINCT floor(a.cell / 288)) AS days
      FROM c a JOIN c b ON a.cell = b.cell AND a.mac < b.mac GROUP BY a.mac, b.mac)
SELECT mac_a, mac_b, shared, shared::DOUBLE / (x.size + y.size - shared) AS likeness
FROM s JOIN n x ON x.mac = mac_a JOIN n y ON y.mac = mac_b
WHERE s.days >= 3 AND 2 * shared >= x.size + y.size - shared
