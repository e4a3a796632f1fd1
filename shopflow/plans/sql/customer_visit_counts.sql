-- Per device: visits, customer visits, first and last arrival.
SELECT mac, count(*)::BIGINT AS visits, (count(*) FILTER (WHERE stay_time > 0))::BIGINT AS customer_visits,
       min(in_time) AS first_in_time, max(in_time) AS last_in_time
FROM visits WHERE in_time IS NOT NULL GROUP BY mac
