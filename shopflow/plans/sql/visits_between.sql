-- Visits that started on 2025-03-10 UTC, both ends included.
SELECT mac, in_time, out_time, stay_time FROM visits WHERE in_time BETWEEN 1741564800 AND 1741651200
