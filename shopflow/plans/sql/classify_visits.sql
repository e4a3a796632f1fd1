-- Visits with bounce, deep and customer flags.
SELECT mac, in_time, out_time, stay_time,
       stay_time <= 180 AS is_bounce, stay_time >= 1200 AS is_deep, stay_time > 0 AS is_customer
FROM visits
