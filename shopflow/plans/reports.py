"""Named reports over a folder of input tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the raw inputs
as ``probes.parquet``, ``probe_log.parquet``, ``visits.parquet`` and
``footfall.parquet``, and returns the report as a lazy DataFrame. Reports
that are jobs also write their output under the session's work folder
(:func:`shopflow.session.work_path`).
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import buckets, cleaning, customers, devices, metrics
from shopflow.operators.visits import clean_probes as _clean_probes
from shopflow.operators.visits import extract_visits as _extract_visits
from shopflow.plans import jobs
from shopflow.session import work_path
from shopflow.sources import sinks
from shopflow.sources.probe_log import parse_probe_log as _parse_probe_log
from shopflow.sources.probe_log import probe_log_quarantine as _probe_log_quarantine
from shopflow.sources.tables import load, table_path

# Fixed parameters of the registered reports.
SPLIT_INSTANT = 1742169600  # 2025-03-17 00:00:00 UTC: the as-of instant and the late-merge cut
DAY_START, DAY_END = 1741564800, 1741651200  # 2025-03-10 00:00:00 to 2025-03-11 00:00:00 UTC
PLACEHOLDER_MAC = "00:00:00:00:00:00"  # address sent by many devices at once


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "visits")


def _probes(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "probes")


def _footfall(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "footfall")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "probe_log")


def _report_out(spark: SparkSession, name: str, folder: str) -> str:
    """Where a report writes its output, one folder per report and input folder."""
    return work_path(spark, "reports", name, hashlib.sha1(folder.encode()).hexdigest()[:12])


# Sightings and devices ----------------------------------------------------


def clean_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings without missing keys or repeats."""
    return _clean_probes(_probes(spark, folder))


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Every device seen."""
    return devices.distinct_devices(_probes(spark, folder))


def device_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting and the sighting count per device."""
    return devices.device_span(_probes(spark, folder))


def repeat_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices seen at two or more distinct instants."""
    return devices.repeat_devices(_probes(spark, folder))


def sightings_after(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, sightings after 2025-03-17 00:00 UTC."""
    return devices.sightings_after(_probes(spark, folder), SPLIT_INSTANT)


def next_sighting(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the first sighting after 2025-03-17 00:00 UTC."""
    return devices.next_sighting(_probes(spark, folder), SPLIT_INSTANT)


def device_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The placeholder address's sightings in time order."""
    return devices.device_timeline(_probes(spark, folder), PLACEHOLDER_MAC)


def extract_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits from sightings, each device's open last visit left out."""
    return _extract_visits(_probes(spark, folder))


def extract_visits_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Visits from sightings, each device's last visit kept."""
    return _extract_visits(_probes(spark, folder), keep_last=True)


# Raw log ----------------------------------------------------------------


def parse_probe_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid log lines as typed sightings."""
    return _parse_probe_log(_log(spark, folder))


def probe_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid log lines, also written to the work folder for inspection."""
    bad = _probe_log_quarantine(_log(spark, folder))
    return sinks.write_report(bad, _report_out(spark, "probe_log_quarantine", folder))


# Visits archive ---------------------------------------------------------


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits archive compacted and written back as a table."""
    compact = cleaning.clean_visits(_visits(spark, folder))
    out = _report_out(spark, "clean_visits", folder)
    sinks.write_table(compact, out)
    return spark.read.parquet(out)


def visits_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Visit rows with missing times or inconsistent stays, written aside."""
    bad = cleaning.visits_quarantine(_visits(spark, folder))
    return sinks.write_report(bad, _report_out(spark, "visits_quarantine", folder))


def visits_between(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that started on 2025-03-10 (UTC), both ends included."""
    return metrics.visits_between(_visits(spark, folder), DAY_START, DAY_END)


def classify_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits flagged as bounce, deep visit and customer visit."""
    return metrics.classify_visits(_visits(spark, folder))


def visits_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visits rendered as JSON Lines and written to the work folder."""
    lines = sinks.visits_json_lines(_visits(spark, folder))
    return sinks.write_report_lines(lines, _report_out(spark, "visits_json_lines", folder))


def customer_first_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the first counted visit and the day it is new."""
    return customers.customer_first_visit(_visits(spark, folder))


def customer_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, visits, customer visits, and first and last arrival."""
    return customers.customer_visit_counts(_visits(spark, folder))


# Buckets ----------------------------------------------------------------


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest visit start."""
    b = buckets.time_bounds(_visits(spark, folder))
    return b.select(b.t0.alias("min_time"), b.t1.alias("max_time"))


def departure_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Departure times of the first and the last visit by arrival."""
    return buckets.departure_bounds(_visits(spark, folder))


def assign_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit with its closed five-minute arrival bucket(s)."""
    return buckets.assign_buckets(_visits(spark, folder), 300)


# Bucket metrics ---------------------------------------------------------


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Visits starting per closed minute."""
    return metrics.arrivals(_visits(spark, folder))


def arrivals_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """Visits starting per half-open minute."""
    return metrics.arrivals(_visits(spark, folder), closed="left")


def bounce_rate_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce rate per half-open five minutes."""
    return metrics.bounce_rate(_visits(spark, folder), closed="left")


def departures_full_range(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per five minutes over the full range of departure times."""
    return metrics.departures(_visits(spark, folder), bounds="full")


def departures_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per half-open five minutes over the arrivals' departure range."""
    return metrics.departures(_visits(spark, folder), closed="left")


def entry_rate_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rate per minute against footfall estimated from arrivals."""
    return metrics.entry_rate_estimated(_visits(spark, folder))


def entry_rate_minute_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rate on whole clock minutes against the measured footfall."""
    v = _visits(spark, folder)
    return metrics.entry_rate(v, _footfall(spark, folder), bounds=buckets.calendar_bounds(v, 60))


def footfall_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One passer-by count per time."""
    return metrics.footfall_dedup(_footfall(spark, folder))


def footfall_factor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares ratio of passers-by to arrivals."""
    return metrics.footfall_factor_fit(_visits(spark, folder), _footfall(spark, folder))


def footfall_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted passers-by for minutes without a usable count."""
    return metrics.footfall_gap_fill(_visits(spark, folder), _footfall(spark, folder))


# Customers and summaries ------------------------------------------------


def average_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stay per closed day."""
    return customers.average_stay(_visits(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per closed day."""
    return customers.active_customers(_visits(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per closed day."""
    return customers.approx_active_customers(_visits(spark, folder))


def cumulative_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers up to the end of each day."""
    return customers.cumulative_customers(_visits(spark, folder))


def approx_cumulative_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers up to the end of each day."""
    return customers.approx_cumulative_customers(_visits(spark, folder))


def new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers new per day."""
    return customers.new_customers(_visits(spark, folder))


def returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers per day."""
    return customers.returning_customers(_visits(spark, folder))


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary on closed hours."""
    return customers.hourly_summary(_visits(spark, folder))


def daily_summary_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The summary on calendar (UTC) days."""
    return customers.calendar_daily_summary(_visits(spark, folder))


def daily_summary_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """The summary on half-open days."""
    return customers.daily_summary(_visits(spark, folder), closed="left")


def daily_summary_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary rendered as JSON Lines and written to the work folder."""
    lines = sinks.summary_json_lines(customers.daily_summary(_visits(spark, folder)).orderBy("time"))
    return sinks.write_report_lines(lines, _report_out(spark, "daily_summary_json_lines", folder))


# Jobs -------------------------------------------------------------------


def _job_out(spark: SparkSession, name: str, folder: str) -> str:
    """The job's output folder, one per report and input folder."""
    return work_path(spark, "jobs", name, hashlib.sha1(folder.encode()).hexdigest()[:12])


def visit_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log to visits, invalid lines set aside."""
    return jobs.visit_extraction_job(
        spark, table_path(folder, "probe_log"), _job_out(spark, "visit_extraction", folder)
    )


def daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary of the visits archive, written as JSON Lines."""
    return jobs.daily_summary_job(spark, table_path(folder, "visits"), _job_out(spark, "daily_summary", folder))


def entry_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rate per minute against the measured footfall, written as JSON Lines."""
    return jobs.entry_rate_job(
        spark,
        table_path(folder, "visits"),
        table_path(folder, "footfall"),
        _job_out(spark, "entry_rate", folder),
    )


def bounce_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce rate per five minutes, written as JSON Lines."""
    return jobs.bounce_rate_job(spark, table_path(folder, "visits"), _job_out(spark, "bounce_rate", folder))


def departures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per five minutes, written as JSON Lines."""
    return jobs.departures_job(spark, table_path(folder, "visits"), _job_out(spark, "departures", folder))


def footfall_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated passers-by per minute, written in the footfall schema."""
    return jobs.footfall_estimate_job(
        spark, table_path(folder, "visits"), _job_out(spark, "footfall_estimate", folder)
    )


def foot_traffic_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every report from the raw log, visits extracted once; returns the daily summary."""
    return jobs.foot_traffic_report_job(
        spark, table_path(folder, "probe_log"), _job_out(spark, "foot_traffic_report", folder)
    )


def conversion_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passers-by, visits and long visits per day, from the raw log and the measured footfall."""
    out = _job_out(spark, "conversion_funnel", folder)
    return jobs.conversion_funnel_job(spark, table_path(folder, "probe_log"), table_path(folder, "footfall"), out)


def occupancy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of devices in the shop over time, written as JSON Lines."""
    return jobs.occupancy_job(spark, table_path(folder, "visits"), _job_out(spark, "occupancy", folder))


def customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who come again, by the week of their first visit, written as JSON Lines."""
    return jobs.customer_retention_job(spark, table_path(folder, "visits"), _job_out(spark, "retention", folder))


def arrivals_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """A forecast of arrivals per hour and its test on the last known week, written as JSON Lines."""
    return jobs.arrivals_forecast_job(spark, table_path(folder, "visits"), _job_out(spark, "forecast", folder))


def customer_return_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance of coming again, tested on the last known week, written as JSON Lines."""
    return jobs.customer_return_job(spark, table_path(folder, "visits"), _job_out(spark, "returns", folder))


def companion_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that come and go together, written as JSON Lines."""
    return jobs.companion_devices_job(spark, table_path(folder, "probes"), _job_out(spark, "companions", folder))


def entry_rate_last_known_job(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per minute over the passers-by last counted, written as JSON Lines."""
    out = _job_out(spark, "entry_rate_last_known", folder)
    return jobs.entry_rate_last_known_job(spark, table_path(folder, "visits"), table_path(folder, "footfall"), out)


def visit_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key figures in total and by day, weekday and hour, written as JSON Lines."""
    return jobs.visit_totals_job(spark, table_path(folder, "visits"), _job_out(spark, "visit_totals", folder))


def visits_pseudonymised_job(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Visits without addresses, written as JSON Lines. Without a ``key``, a new one is drawn and forgotten."""
    out = _job_out(spark, "visits_pseudonymised", folder)
    return jobs.visits_pseudonymised_job(spark, table_path(folder, "visits"), key or secrets.token_hex(32), out)


# Further reports -------------------------------------------------------


def stay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per stay length in each closed day bucket."""
    return metrics.stay_distribution(_visits(spark, folder))


def busiest_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest five-minute arrival buckets of each day."""
    return metrics.busiest_buckets(_visits(spark, folder))


def footfall_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of two minutes or more in the measured passer-by series."""
    return metrics.footfall_outages(_footfall(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrivals per hour of the week."""
    return metrics.weekday_profile(_visits(spark, folder))


def returning_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the first and the latest counted visit of returning customers."""
    return customers.returning_interval(_visits(spark, folder))


def staff_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices in the shop for hours on many days."""
    return devices.staff_devices(_probes(spark, folder))


def device_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses reported under several spellings."""
    return devices.device_spellings(_probes(spark, folder))


def weekly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of the last seven days, for each day."""
    return customers.rolling_customers(_visits(spark, folder))


def stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile stay per day."""
    return metrics.stay_percentiles(_visits(spark, folder))
