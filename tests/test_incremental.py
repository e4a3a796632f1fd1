"""Visit store merges, streams with a stop and restart, and the batch jobs."""

from __future__ import annotations

import json
import random

import pytest
from brute import visits_by_walk
from conftest import rows

from shopflow.operators import customers, merge, metrics
from shopflow.operators.merge import VisitStore
from shopflow.plans import jobs
from shopflow.streaming import intake
from shopflow.streaming import metrics as smetrics
from shopflow.streaming import visits as svisits

PROBES = "mac string, time bigint"
VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"


def _sightings(seed, n=1500):
    rng = random.Random(seed)
    out = []
    for d in range(10):
        t = 1_000_000 + rng.randint(0, 5000)
        for _ in range(n // 10):
            t += rng.choice([5, 60, 119, 121, 150, 239, 240, 700, 4000])
            out.append((f"d{d}", t))
    return out


def _late_split(pairs, seed):
    """Two deliveries: most rows first, then a late share spread over the whole span."""
    rng = random.Random(seed)
    late = [p for p in pairs if rng.random() < 0.2]
    late_set = set(late)
    first = [p for p in pairs if p not in late_set]
    return first, late


def test_store_merge_equals_batch_extraction(spark, scratch):
    pairs = _sightings(1)
    first, late = _late_split(pairs, 2)
    store = VisitStore(spark, str(scratch / "store"))
    store.merge(spark.createDataFrame(first, PROBES))
    assert rows(store.visits()) == visits_by_walk(first)
    store.merge(spark.createDataFrame(late, PROBES))
    assert rows(store.visits()) == visits_by_walk(pairs)
    stored = store.sightings().count()
    assert stored == len(set(pairs))
    # a replayed batch leaves both tables unchanged
    store.merge(spark.createDataFrame(late, PROBES))
    assert rows(store.visits()) == visits_by_walk(pairs)
    assert store.sightings().count() == stored


def test_store_rewrites_only_touched_devices(spark, scratch):
    store = VisitStore(spark, str(scratch / "store"))
    store.merge(spark.createDataFrame([("a", 0), ("a", 1000), ("b", 0), ("b", 1000)], PROBES))
    before_b = rows(store.visits().where("mac = 'b'"))
    # a late sighting fills a's gap and merges its two visits into one open visit
    store.merge(spark.createDataFrame([("a", 100), ("a", 220), ("a", 340), ("a", 460), ("a", 580), ("a", 700), ("a", 820), ("a", 940)], PROBES))
    assert rows(store.visits().where("mac = 'a'")) == []
    assert rows(store.visits().where("mac = 'b'")) == before_b == [("b", 0, 60, 60)]


def test_interrupted_merges_are_completed_by_the_next(spark, scratch, monkeypatch):
    pairs = _sightings(11, n=600)
    first, late = _late_split(pairs, 12)
    store = VisitStore(spark, str(scratch / "store"))
    store.merge(spark.createDataFrame(first, PROBES))
    write = merge.write_days

    def stop_before_visits(rows, path, *order):
        if "/visits/" in path:  # some days written, but not finished
            write(rows.where("day % 2 = 0"), path, *order)
            (path_ := scratch / "store" / "visits" / path.rsplit("/", 1)[1] / "_SUCCESS").unlink()
            raise RuntimeError(f"stopped for the test: {path_}")
        write(rows, path, *order)

    with monkeypatch.context() as patch:
        patch.setattr(merge, "write_days", stop_before_visits)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            store.merge(spark.createDataFrame(late, PROBES))
    assert rows(store.visits()) == visits_by_walk(first)
    store.merge(spark.createDataFrame(late, PROBES))
    assert rows(store.visits()) == visits_by_walk(pairs)
    assert store.sightings().count() == len(set(pairs))


def _write_parts(spark, path, parts, schema):
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/delivery={i}")


def test_sightings_stream_survives_restart(spark, scratch):
    pairs = _sightings(3)
    first, late = _late_split(pairs, 4)
    src, root = scratch / "src", scratch / "run"
    store = VisitStore(spark, str(root / "store"))
    _write_parts(spark, src, [first], PROBES)
    svisits.stream_probes_into(spark, f"{src}/delivery=*", store, str(root / "checkpoint"))
    assert rows(store.visits()) == visits_by_walk(first)
    # the stream stopped; late rows arrive; the restarted stream picks up only the new file
    spark.createDataFrame(late, PROBES).coalesce(1).write.parquet(f"{src}/delivery=1")
    svisits.stream_probes_into(spark, f"{src}/delivery=*", store, str(root / "checkpoint"))
    assert rows(store.visits()) == visits_by_walk(pairs)
    svisits.stream_probes_into(spark, f"{src}/delivery=*", store, str(root / "checkpoint"))
    assert rows(store.visits()) == visits_by_walk(pairs)


def test_log_stream_sets_bad_lines_aside(spark, scratch):
    pairs = _sightings(5, n=400)
    # log lines made up for the test, with two bad ones
    lines = [(i, json.dumps({"mac": m, "time": t})) for i, (m, t) in enumerate(pairs)]
    lines += [(10_000, '{"mac":"d1","time":1.5}'), (10_001, "")]
    src, root = scratch / "src", scratch / "run"
    _write_parts(spark, src, [lines[:200], lines[200:]], "line_id bigint, line string")
    store = VisitStore(spark, str(root / "store"))
    svisits.stream_log_into(spark, f"{src}/delivery=*", store, str(root / "rejected"), str(root / "checkpoint"))
    assert rows(store.visits()) == visits_by_walk(pairs)
    rejected = {r.line_id for r in spark.read.parquet(str(root / "rejected")).collect()}
    assert rejected == {10_000, 10_001}


def test_text_logs_are_accounted_for_across_restarts(spark, scratch, monkeypatch):
    # log lines made up for the test
    good = [json.dumps({"mac": f"d{i % 3}", "time": 1_000_000 + 400 * i}) for i in range(60)]
    logs = {"a": ["", *good[:20], "no json", good[0]], "b": good[20:40], "c": [*good[40:], " "], "d": ["{}"]}
    (scratch / "logs").mkdir()
    store, root = VisitStore(spark, str(scratch / "store")), str(scratch / "intake")

    def arrive(*names):
        for name in names:
            (scratch / "logs" / name).write_text("".join(f"{line}\n" for line in logs[name]))

    def take_in():
        intake.stream_text_logs(spark, str(scratch / "logs"), root, store, files_per_batch=1)

    arrive("a", "b")
    take_in()
    arrive("c", "d")
    with monkeypatch.context() as patch:  # stops after the lines of a log are written, before its visits are
        patch.setattr(store, "merge", lambda _: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            take_in()
    take_in()
    take_in()
    got = {r.log.rsplit("/", 1)[1]: tuple(r)[1:] for r in intake.log_account(spark, root).collect()}
    assert {n: r[:4] for n, r in got.items()} == {"a": (23, 21, 2, 3), "b": (20, 20, 0, 3), "c": (21, 20, 1, 3), "d": (1, 0, 1, 0)}
    assert got["b"][4:] == (1_008_000, 1_015_600) and got["d"][4:] == (None, None)
    assert {r.line for r in intake.rejected_lines(spark, root).collect()} == {"", "no json", " ", "{}"}
    sightings = [json.loads(line) for line in good]
    assert rows(store.visits()) == visits_by_walk([(s["mac"], s["time"]) for s in sightings])


def _visit_rows(seed, n=800):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        t = 2_000_000 + rng.randint(0, 3 * 86_400) // 30 * 30
        s = rng.choice([0, 60, 180, 300, 1260, None])
        out.append((f"m{rng.randint(0, 200)}", t, None if s is None else t + s, s))
    out.append(("late", 1_900_000, 1_900_060, 60))  # moves t0 back when it arrives
    return out


def test_streaming_metrics_follow_late_rows(spark, scratch):
    data = _visit_rows(6)
    src, root = scratch / "src", scratch / "run"
    _write_parts(spark, src, [data[:-1]], VISITS)
    smetrics.run_per_second_stream(spark, f"{src}/delivery=*", str(root))
    spark.createDataFrame(data[-1:], VISITS).coalesce(1).write.parquet(f"{src}/delivery=1")
    smetrics.run_per_second_stream(spark, f"{src}/delivery=*", str(root))
    seconds = smetrics.read_seconds(spark, str(root))
    pairs = smetrics.read_customer_pairs(spark, str(root))
    batch = spark.createDataFrame(data, VISITS)
    assert rows(smetrics.arrivals_from_seconds(seconds)) == rows(metrics.arrivals(batch))
    assert rows(smetrics.bounce_rate_from_seconds(seconds)) == rows(metrics.bounce_rate(batch))
    assert rows(smetrics.summary_from_seconds(seconds, pairs)) == rows(customers.daily_summary(batch))


def test_report_job_writes_every_report(spark, scratch, data_dir):
    out = scratch / "out"
    log = str(data_dir / "sf0.001" / "probe_log.parquet")
    summary = jobs.foot_traffic_report_job(spark, log, str(out))
    visits = spark.read.schema(VISITS).json(str(out / "visits"))
    assert rows(visits) == rows(jobs.visit_extraction_job(spark, log, str(scratch / "again")))
    assert rows(summary) == rows(customers.daily_summary(visits))

    def written(name, schema):
        return rows(spark.read.schema(schema).json(str(out / name)))

    assert written("bounce_rate", "time bigint, jump_rate double, jump_num bigint, visit_num bigint") == rows(
        metrics.bounce_rate(visits)
    )
    assert written("departures", "time bigint, num bigint") == rows(metrics.departures(visits))
    assert written("footfall", "time bigint, num bigint") == rows(metrics.estimate_footfall(metrics.arrivals(visits)))
    assert written("entry_rate", "time bigint, num bigint, in_rate double") == rows(metrics.entry_rate_estimated(visits))
    rejected = spark.read.json(str(out / "rejected"))
    assert rejected.count() > 0
    first_line = spark.read.text(str(out / "daily_summary")).first().value
    assert list(json.loads(first_line))[0] == "time"


def test_extraction_job_rerun_gives_same_output(spark, scratch, data_dir):
    log = str(data_dir / "sf0.001" / "probe_log.parquet")
    a = rows(jobs.visit_extraction_job(spark, log, str(scratch / "o")))
    b = rows(jobs.visit_extraction_job(spark, log, str(scratch / "o")))
    assert a == b and a


def test_command_line_jobs(spark, scratch, data_dir):
    folder = data_dir / "sf0.001"
    out = scratch / "cli"
    jobs.run(spark, jobs.parser().parse_args(["daily", "--visits", str(folder / "visits.parquet"), "--out", str(out)]))
    written = rows(spark.read.schema(
        "time bigint, jump_out_rate double, deep_in_rate double, avg_stay_time double, "
        "new_num bigint, old_num bigint, customer_num bigint").json(str(out / "daily_summary")))
    assert written == rows(customers.daily_summary(spark.read.parquet(str(folder / "visits.parquet"))))
    jobs.run(spark, jobs.parser().parse_args(["merge", "--probes", str(folder / "probes.parquet"), "--out", str(out)]))
    store = VisitStore(spark, str(out / "store"))
    probes = spark.read.parquet(str(folder / "probes.parquet")).collect()
    assert rows(store.visits()) == visits_by_walk([(r.mac, r.time) for r in probes])


def test_store_merges_in_time_order_with_late_rows(spark, scratch):
    rng = random.Random(21)
    pairs = _sightings(8, n=2000)
    cut_points = sorted({t for _, t in pairs})
    edges = [cut_points[len(cut_points) * k // 4] for k in range(1, 4)]
    batches = [[], [], [], []]
    for mac, t in pairs:
        k = sum(t >= e for e in edges)
        if k and rng.random() < 0.05:
            k -= 1 if rng.random() < 0.5 else 0  # a few rows arrive one batch late
        if k < 3 and rng.random() < 0.03:
            k = 3  # and a few much later
        batches[k].append((mac, t))
    store = VisitStore(spark, str(scratch / "store"))
    seen = []
    for b in batches:
        seen += b
        store.merge(spark.createDataFrame(b, PROBES))
        assert rows(store.visits()) == visits_by_walk(seen)
    assert store.sightings().count() == len(set(pairs))


def test_daily_job_reads_every_file_of_a_folder_or_glob(spark, scratch, data_dir):
    visits = spark.read.parquet(str(data_dir / "sf0.001" / "visits.parquet"))
    folder = scratch / "archive"
    first, second = visits.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(folder / "week1"))
    second.write.json(str(scratch / "json" / "week2"))
    want = rows(customers.daily_summary(visits))
    assert rows(jobs.daily_summary_job(spark, f"{folder}/*", str(scratch / "o1"))) == rows(
        customers.daily_summary(spark.read.parquet(str(folder / "week1")))
    )
    both = first.unionByName(spark.read.schema(VISITS).json(str(scratch / "json" / "week2")))
    assert rows(customers.daily_summary(both)) == want
    second.write.parquet(str(folder / "week2"))
    assert rows(jobs.daily_summary_job(spark, f"{folder}/*", str(scratch / "o2"))) == want


def test_store_sightings_prune_by_day(spark, scratch):
    from pyspark.sql import functions as F

    pairs = [(f"d{i % 5}", 86_400 * day + 60 * i) for day in range(6) for i in range(20)]
    store = VisitStore(spark, str(scratch / "store"))
    store.merge(spark.createDataFrame(pairs, PROBES))
    recent = store.sightings().where(F.col("day") >= 4)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan and ">= 4)" in plan
    assert recent.count() == sum(1 for _, t in pairs if t // 86_400 >= 4)
