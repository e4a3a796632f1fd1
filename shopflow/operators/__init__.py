"""DataFrame-to-DataFrame operators: visit extraction, buckets, metrics, customers, the visit store."""

from shopflow.operators.buckets import (
    assign_buckets,
    calendar_bounds,
    departure_bounds,
    time_bounds,
)
from shopflow.operators.campaigns import campaign_report
from shopflow.operators.changes import arrivals_per_day, level_changes
from shopflow.operators.cleaning import clean_visits, pseudonymised, visit_corrections, visits_quarantine
from shopflow.operators.companions import companion_devices
from shopflow.operators.customers import (
    active_customers,
    approx_active_customers,
    approx_cumulative_customers,
    average_stay,
    calendar_daily_summary,
    cumulative_customers,
    customer_first_visit,
    customer_visit_counts,
    daily_summary,
    hourly_summary,
    new_customers,
    returning_customers,
    rolling_customers,
    summary,
)
from shopflow.operators.devices import (
    device_span,
    device_timeline,
    distinct_devices,
    next_sighting,
    repeat_devices,
    sightings_after,
)
from shopflow.operators.merge import VisitStore, visits_late_merge
from shopflow.operators.metrics import (
    arrivals,
    arrivals_on_minutes,
    bounce_rate,
    busiest_buckets,
    classify_visits,
    departures,
    entry_rate,
    entry_rate_estimated,
    entry_rate_from,
    entry_rate_last_known,
    estimate_footfall,
    footfall_dedup,
    footfall_factor_fit,
    footfall_gap_fill,
    footfall_outages,
    last_known,
    repeatable_factor,
    stay_distribution,
    stay_percentiles,
    visit_totals,
    visits_between,
)
from shopflow.operators.visits import clean_probes, extract_visits, visits_with_last

__all__ = [
    "VisitStore",
    "active_customers",
    "approx_active_customers",
    "approx_cumulative_customers",
    "arrivals",
    "arrivals_on_minutes",
    "arrivals_per_day",
    "assign_buckets",
    "average_stay",
    "bounce_rate",
    "busiest_buckets",
    "calendar_bounds",
    "calendar_daily_summary",
    "campaign_report",
    "classify_visits",
    "clean_probes",
    "clean_visits",
    "companion_devices",
    "cumulative_customers",
    "customer_first_visit",
    "customer_visit_counts",
    "daily_summary",
    "departure_bounds",
    "departures",
    "device_span",
    "device_timeline",
    "distinct_devices",
    "entry_rate",
    "entry_rate_estimated",
    "entry_rate_from",
    "entry_rate_last_known",
    "estimate_footfall",
    "extract_visits",
    "footfall_dedup",
    "footfall_factor_fit",
    "footfall_gap_fill",
    "footfall_outages",
    "hourly_summary",
    "last_known",
    "level_changes",
    "new_customers",
    "next_sighting",
    "pseudonymised",
    "repeat_devices",
    "repeatable_factor",
    "returning_customers",
    "rolling_customers",
    "sightings_after",
    "stay_distribution",
    "stay_percentiles",
    "summary",
    "time_bounds",
    "visit_corrections",
    "visit_totals",
    "visits_between",
    "visits_late_merge",
    "visits_quarantine",
    "visits_with_last",
]
