-- Distinct visit rows with a start time.
SELECT DISTINCT mac, in_time, out_time, stay_time FROM visits WHERE in_time IS NOT NULL
