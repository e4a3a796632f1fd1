-- One passer-by count per time: the largest non-null count.
SELECT time, max(num) AS num FROM footfall WHERE num IS NOT NULL GROUP BY time
