"""Batch jobs: read inputs, compute a report, write it as JSON Lines.

Every job takes its input and output locations as arguments, writes with
``mode("overwrite")`` so a rerun after a failure replaces partial output with
the same result, and returns the report as a DataFrame.

Run from the command line::

    python -m shopflow.plans.jobs report  --log  LOG   --out OUT
    python -m shopflow.plans.jobs visits  --log  LOG   --out OUT
    python -m shopflow.plans.jobs daily   --visits V   --out OUT
    python -m shopflow.plans.jobs entry   --visits V --footfall F --out OUT
    python -m shopflow.plans.jobs bounce  --visits V   --out OUT
    python -m shopflow.plans.jobs departures --visits V --out OUT
    python -m shopflow.plans.jobs footfall --visits V  --out OUT
    python -m shopflow.plans.jobs funnel  --log LOG --footfall F --out OUT
    python -m shopflow.plans.jobs occupancy --visits V --out OUT
    python -m shopflow.plans.jobs retention --visits V --out OUT
    python -m shopflow.plans.jobs forecast --visits V  --out OUT
    python -m shopflow.plans.jobs returns --visits V   --out OUT
    python -m shopflow.plans.jobs companions --probes P --out OUT
    python -m shopflow.plans.jobs entry-last-known --visits V --footfall F --out OUT
    python -m shopflow.plans.jobs totals  --visits V   --out OUT
    python -m shopflow.plans.jobs changes --visits V   --out OUT
    python -m shopflow.plans.jobs campaigns --visits V --campaigns C --out OUT
    python -m shopflow.plans.jobs pseudonyms --visits V --key-file K --out OUT
    python -m shopflow.plans.jobs merge   --probes P   --out STORE
    python -m shopflow.plans.jobs stream-visits --probes DIR --out STORE [--every "1 minute"]
    python -m shopflow.plans.jobs stream-log    --log DIR    --out STORE [--every "1 minute"]
    python -m shopflow.plans.jobs stream-text-logs --log DIR --out STORE [--every "1 minute"]

``--format`` picks ``parquet`` (default) or ``json`` inputs; paths may be
files, folders or globs on any Hadoop file system. A ``json`` log holds one
sighting a line, ``{"mac": .., "time": ..}``. Campaigns are JSON Lines with ``campaign``,
``start_time`` and ``end_time``, and the key file holds the secret for pseudonyms. ``--footfall-format`` is for a
footfall table in another format than the visits. ``merge`` folds a batch
of sightings into the visit store at ``--out`` (its ``visits/`` table is
kept current); the stream commands do the same for files arriving
in a folder, keeping their checkpoint under the store, and either drain the
available files and stop or, with ``--every``, keep running.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import is_customer
from shopflow.operators.buckets import time_bounds
from shopflow.operators.campaigns import campaign_report
from shopflow.operators.changes import arrivals_per_day, level_changes
from shopflow.operators.cleaning import pseudonymised, visit_corrections
from shopflow.operators.companions import companion_devices
from shopflow.operators.customers import daily_summary
from shopflow.operators.metrics import (
    arrivals,
    bounce_rate,
    departures,
    entry_rate,
    entry_rate_from,
    entry_rate_last_known,
    estimate_footfall,
    visit_totals,
)
from shopflow.operators.planning import (
    HOUR,
    WEEK,
    arrivals_forecast,
    arrivals_per_hour,
    conversion_funnel,
    customer_retention,
    occupancy,
    return_chances,
)
from shopflow.operators.visits import extract_visits
from shopflow.sources.probe_log import with_parsed_line
from shopflow.sources.sinks import write_json_lines, write_report, write_visits_json_lines
from shopflow.sources.tables import read_footfall, read_probe_log, read_probes, read_visits

SUMMARY_RATES = ("jump_out_rate", "deep_in_rate")
STAGED_SCHEMA = "line_id bigint, line string, mac string, time bigint, is_valid boolean"


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def visit_extraction_job(
    spark: SparkSession, log_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Raw log lines to visits.

    Writes under ``out_dir``: ``parsed/`` (the log parsed once, as Parquet
    partitioned by ``is_valid``: typed sightings for valid lines, the text
    only for invalid ones), ``rejected/`` (invalid lines with their
    ``line_id``, as JSON Lines) and ``visits/`` (JSON Lines, one visit per
    line). Returns the visits read back from what was written.

    The staged table cuts the lineage: the log is read and parsed in one
    pass, and extraction reads only the compact ``(mac, time)`` columns of
    the valid partition.
    """
    parsed = with_parsed_line(read_probe_log(spark, log_path, fmt))
    staged = parsed.select(
        "line_id",
        F.when(~F.col("is_valid"), F.col("line")).alias("line"),
        "mac",
        "time",
        "is_valid",
    )
    staged_path = _out(out_dir, "parsed")
    staged.write.mode("overwrite").partitionBy("is_valid").parquet(staged_path)
    table = spark.read.schema(STAGED_SCHEMA).parquet(staged_path)
    rejected = table.where(~F.col("is_valid")).select("line_id", "line")
    write_json_lines(rejected, _out(out_dir, "rejected"), order_by=())
    sightings = table.where(F.col("is_valid")).select("mac", "time")
    write_visits_json_lines(extract_visits(sightings), _out(out_dir, "visits"))
    return read_visits(spark, _out(out_dir, "visits"), "json")


def daily_summary_job(
    spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """All visit files of a folder or pattern to the daily summary (JSON Lines,
    rates with two decimals)."""
    report = daily_summary(read_visits(spark, visits_path, fmt))
    return write_report(report, _out(out_dir, "daily_summary"), SUMMARY_RATES)


def entry_rate_job(
    spark: SparkSession,
    visits_path: str,
    footfall_path: str,
    out_dir: str,
    fmt: str = "parquet",
    footfall_fmt: str | None = None,
) -> DataFrame:
    """Arrivals per minute and their share of the measured passers-by."""
    footfall = read_footfall(spark, footfall_path, footfall_fmt or fmt)
    report = entry_rate(read_visits(spark, visits_path, fmt), footfall)
    return write_report(report, _out(out_dir, "entry_rate"), ("in_rate",))


def entry_rate_last_known_job(
    spark: SparkSession,
    visits_path: str,
    footfall_path: str,
    out_dir: str,
    fmt: str = "parquet",
    footfall_fmt: str | None = None,
) -> DataFrame:
    """Arrivals per minute and their share of the passers-by last counted."""
    footfall = read_footfall(spark, footfall_path, footfall_fmt or fmt)
    report = entry_rate_last_known(read_visits(spark, visits_path, fmt), footfall)
    return write_report(report, _out(out_dir, "entry_rate_last_known"), ("in_rate",))


def visit_totals_job(spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Key figures in total and by day, weekday and hour of the day."""
    report = visit_totals(read_visits(spark, visits_path, fmt))
    return write_report(report, _out(out_dir, "visit_totals"), order_by=("level", "value"))


def campaign_report_job(
    spark: SparkSession, visits_path: str, campaigns: DataFrame, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Visits, customers and time in the shop during each of the given campaigns."""
    report = campaign_report(read_visits(spark, visits_path, fmt), campaigns)
    return write_report(report, _out(out_dir, "campaigns"), order_by=("campaign",))


def visit_corrections_job(spark: SparkSession, before: DataFrame, after: DataFrame, out_dir: str) -> DataFrame:
    """From the sightings known earlier and those known now, the visits that were added, removed or changed."""
    report = visit_corrections(extract_visits(before), extract_visits(after))
    return write_report(report, _out(out_dir, "visit_corrections"), order_by=())


def visits_pseudonymised_job(
    spark: SparkSession, visits_path: str, key: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Visits with a pseudonym, made with a secret key, in place of each address."""
    report = pseudonymised(read_visits(spark, visits_path, fmt), key)
    return write_report(report, _out(out_dir, "visits_pseudonymised"), order_by=())


def arrivals_change_job(spark: SparkSession, visits: DataFrame, out_dir: str) -> DataFrame:
    """The runs of days on which the level of arrivals stayed the same."""
    return write_report(level_changes(arrivals_per_day(visits)), _out(out_dir, "arrivals_change"))


def bounce_rate_job(
    spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Visits, bounces and their ratio per five minutes of arrival."""
    report = bounce_rate(read_visits(spark, visits_path, fmt))
    return write_report(report, _out(out_dir, "bounce_rate"), ("jump_rate",))


def departures_job(
    spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Visits ending per five minutes, over the departure range of the first
    and last arrivals."""
    report = departures(read_visits(spark, visits_path, fmt))
    return write_report(report, _out(out_dir, "departures"))


def footfall_estimate_job(
    spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Passers-by per minute estimated from arrivals, written in the footfall
    schema so the entry-rate job can read it."""
    report = estimate_footfall(arrivals(read_visits(spark, visits_path, fmt)))
    return write_report(report, _out(out_dir, "footfall"))


def foot_traffic_report_job(
    spark: SparkSession, log_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """From the raw log, every report, with visits extracted once.

    Writes under ``out_dir``: ``rejected/``, ``visits/``, ``arrivals/``,
    ``footfall/`` (estimated), ``entry_rate/`` (against the estimate),
    ``bounce_rate/``, ``departures/`` and ``daily_summary/``. The visits are
    written first and read back, which cuts the lineage: the reports never
    re-run the extraction. Returns the daily summary.
    """
    visits = visit_extraction_job(spark, log_path, out_dir, fmt)
    visits = visits.persist(StorageLevel.MEMORY_AND_DISK)
    # One global aggregate gives the grid origin of every report; it is a
    # single row, so it is taken once and passed on as constants.
    t0, t1 = time_bounds(visits).first()
    bounds = None if t0 is None else (t0, t1)
    arr = arrivals(visits, bounds=bounds)
    foot = estimate_footfall(arr)
    write_json_lines(arr, _out(out_dir, "arrivals"))
    write_json_lines(foot, _out(out_dir, "footfall"))
    write_json_lines(entry_rate_from(arr, foot), _out(out_dir, "entry_rate"), ("in_rate",))
    write_json_lines(bounce_rate(visits, bounds=bounds), _out(out_dir, "bounce_rate"), ("jump_rate",))
    write_json_lines(departures(visits), _out(out_dir, "departures"))
    report = write_report(daily_summary(visits, bounds=bounds), _out(out_dir, "daily_summary"), SUMMARY_RATES)
    visits.unpersist()
    return report


def conversion_funnel_job(
    spark: SparkSession,
    log_path: str,
    footfall_path: str,
    out_dir: str,
    fmt: str = "parquet",
    footfall_fmt: str | None = None,
) -> DataFrame:
    """From the raw log and the measured passers-by, who came in, stayed and stayed long, per day."""
    visits = visit_extraction_job(spark, log_path, out_dir, fmt)
    report = conversion_funnel(visits, read_footfall(spark, footfall_path, footfall_fmt or fmt))
    return write_report(report, _out(out_dir, "conversion_funnel"))


def occupancy_job(spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """The number of devices in the shop over time."""
    return write_report(occupancy(read_visits(spark, visits_path, fmt)), _out(out_dir, "occupancy"))


def customer_retention_job(spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Customers who come again, by the week of their first visit."""
    report = customer_retention(read_visits(spark, visits_path, fmt))
    return write_report(report, _out(out_dir, "customer_retention"), ("rate",), ("cohort", "weeks_later"))


def arrivals_forecast_job(spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Forecast the arrivals per hour of the week after the last visit, and test the method on the week before.

    Writes ``forecast/`` (the coming 168 hours, learned from all visits) and
    ``forecast_test/`` (the last 168 known hours with their arrivals and what
    the visits before them predict). Returns the latter.
    """
    hours = arrivals_per_hour(read_visits(spark, visits_path, fmt))
    last = hours.agg(F.max("time")).first()[0] or 0
    write_json_lines(arrivals_forecast(hours, last + HOUR), _out(out_dir, "forecast"))
    test = arrivals_forecast(hours, last + HOUR - WEEK).join(hours, "time", "left")
    report = test.select("time", F.coalesce("num", F.lit(0)).cast("long").alias("num"), "forecast")
    return write_report(report, _out(out_dir, "forecast_test"))


def customer_return_job(spark: SparkSession, visits_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Predict who comes again in the week after the last visit, and test the method on the week before.

    Writes ``return_chances/`` (the coming week, learned from all visits) and
    ``return_test/`` (the last known week, learned from the visits before it, with
    who did return). Returns the latter.
    """
    visits = read_visits(spark, visits_path, fmt)
    last = visits.where(is_customer()).agg(F.max("in_time")).first()[0] or 0
    write_json_lines(return_chances(visits, last).drop("returned"), _out(out_dir, "return_chances"), order_by=())
    return write_report(return_chances(visits, last - WEEK), _out(out_dir, "return_test"), order_by=())


def companion_devices_job(spark: SparkSession, probes_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Devices that come and go together, which may be one customer."""
    report = companion_devices(read_probes(spark, probes_path, fmt))
    return write_report(report, _out(out_dir, "companion_devices"), order_by=())


def parser() -> argparse.ArgumentParser:
    """The command-line parser."""
    cli = argparse.ArgumentParser(prog="shopflow.plans.jobs", description=__doc__.split("\n\n")[0])
    cli.add_argument(
        "job",
        choices=[
            "report", "visits", "daily", "entry", "bounce", "departures", "footfall",
            "funnel", "occupancy", "retention", "forecast", "returns", "companions",
            "entry-last-known", "totals", "changes", "campaigns", "pseudonyms",
            "merge", "stream-visits", "stream-log", "stream-text-logs",
        ],
    )
    cli.add_argument("--log")
    cli.add_argument("--visits")
    cli.add_argument("--footfall")
    cli.add_argument("--probes")
    cli.add_argument("--campaigns")
    cli.add_argument("--key-file")
    cli.add_argument("--every")
    cli.add_argument("--out", required=True)
    cli.add_argument("--format", default="parquet", choices=["parquet", "json"])
    cli.add_argument("--footfall-format", choices=["parquet", "json"])
    return cli


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)

    from shopflow.session import build_session

    spark = build_session()
    try:
        run(spark, args)
    finally:
        spark.stop()
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job named by parsed command-line arguments on ``spark``."""
    if args.job == "report":
        foot_traffic_report_job(spark, args.log, args.out, args.format)
    elif args.job == "visits":
        visit_extraction_job(spark, args.log, args.out, args.format)
    elif args.job == "daily":
        daily_summary_job(spark, args.visits, args.out, args.format)
    elif args.job == "entry":
        entry_rate_job(spark, args.visits, args.footfall, args.out, args.format, args.footfall_format)
    elif args.job == "bounce":
        bounce_rate_job(spark, args.visits, args.out, args.format)
    elif args.job == "departures":
        departures_job(spark, args.visits, args.out, args.format)
    elif args.job == "footfall":
        footfall_estimate_job(spark, args.visits, args.out, args.format)
    elif args.job == "funnel":
        conversion_funnel_job(spark, args.log, args.footfall, args.out, args.format, args.footfall_format)
    elif args.job == "occupancy":
        occupancy_job(spark, args.visits, args.out, args.format)
    elif args.job == "retention":
        customer_retention_job(spark, args.visits, args.out, args.format)
    elif args.job == "forecast":
        arrivals_forecast_job(spark, args.visits, args.out, args.format)
    elif args.job == "returns":
        customer_return_job(spark, args.visits, args.out, args.format)
    elif args.job == "companions":
        companion_devices_job(spark, args.probes, args.out, args.format)
    elif args.job == "entry-last-known":
        entry_rate_last_known_job(spark, args.visits, args.footfall, args.out, args.format, args.footfall_format)
    elif args.job == "totals":
        visit_totals_job(spark, args.visits, args.out, args.format)
    elif args.job == "changes":
        arrivals_change_job(spark, read_visits(spark, args.visits, args.format), args.out)
    elif args.job == "campaigns":
        campaigns = spark.read.schema("campaign long, start_time long, end_time long").json(args.campaigns)
        campaign_report_job(spark, args.visits, campaigns, args.out, args.format)
    elif args.job == "pseudonyms":
        visits_pseudonymised_job(spark, args.visits, Path(args.key_file).read_text().strip(), args.out, args.format)
    else:
        from shopflow.operators.merge import VisitStore
        from shopflow.streaming.intake import stream_text_logs
        from shopflow.streaming.visits import stream_log_into, stream_probes_into

        store = VisitStore(spark, f"{args.out.rstrip('/')}/store")
        checkpoint = f"{args.out.rstrip('/')}/checkpoint"
        if args.job == "merge":
            store.merge(read_probes(spark, args.probes, args.format))
        elif args.job == "stream-visits":
            query = stream_probes_into(spark, args.probes, store, checkpoint, every=args.every, fmt=args.format)
            if query is not None:
                query.awaitTermination()
        elif args.job == "stream-text-logs":
            query = stream_text_logs(spark, args.log, f"{args.out.rstrip('/')}/intake", store, every=args.every)
            if query is not None:
                query.awaitTermination()
        else:
            rejected = f"{args.out.rstrip('/')}/rejected"
            query = stream_log_into(spark, args.log, store, rejected, checkpoint, every=args.every, fmt=args.format)
            if query is not None:
                query.awaitTermination()


if __name__ == "__main__":
    sys.exit(main())
