-- Visit rows with a missing time or stay, or a stay that disagrees with the times.
SELECT mac, in_time, out_time, stay_time FROM visits
WHERE in_time IS NULL OR out_time IS NULL OR stay_time IS NULL OR stay_time <> out_time - in_time
