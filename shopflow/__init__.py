"""shopflow: shop foot-traffic analytics on Spark.

Turns a log of device sightings ``(mac, time)`` into shop visits, and visits
into foot-traffic reports: arrivals, departures, estimated footfall, entry
rate, bounce rate, deep-visit rate, mean stay, and new and returning
customers. Every operator is a lazy ``DataFrame -> DataFrame`` function that
runs distributed on Spark.
"""

__version__ = "0.1.0"
