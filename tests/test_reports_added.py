"""Weekly profile, return intervals, staff devices, spellings; and cases that once went wrong."""

from __future__ import annotations

import json

import pytest
from brute import visits_by_walk
from conftest import rows

from shopflow.operators import customers, devices, merge, metrics
from shopflow.operators.visits import extract_visits
from shopflow.plans import jobs

PROBES = "mac string, time bigint"
VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"
DAY, HOUR = 86_400, 3600


def test_weekday_profile(spark):
    monday = 4 * DAY  # 1970-01-05
    times = [monday, monday, monday + 2 * HOUR, monday + 7 * DAY + 5]
    got = {r[:2]: r[2:] for r in rows(metrics.weekday_profile(spark.createDataFrame([("a", t, t, 0) for t in times] + [("a", None, 1, 1)], VISITS)))}
    assert len(got) == 168
    assert got[1, 0] == (2, 1.5) and got[1, 2] == (1, 1.0) and got[7, 23] == (1, 0.0)
    assert metrics.weekday_profile(spark.createDataFrame([], VISITS)).count() == 0


def test_returning_interval(spark):
    data = [("z", 0, 0, 0), ("a", 10, 70, 60), ("a", DAY + 10, 70, 60), ("b", 10, 70, 60), ("b", 500, 70, 60), ("edge", DAY, 70, 60), ("no", 5, 5, 0)]
    got = rows(customers.returning_interval(spark.createDataFrame(data, VISITS)))
    assert got == [("a", 10, DAY + 10, 1.0), ("edge", DAY, DAY, 0.0)]


def test_staff_devices(spark):
    seen = [("staff", d * DAY + s) for d in range(11) for s in range(0, 5 * HOUR, 100)] + [("guest", d * DAY) for d in range(12)]
    got = rows(devices.staff_devices(spark.createDataFrame(seen, PROBES)))
    assert [r[:2] for r in got] == [("staff", 10)] and got[0][2] > 14_400  # the last visit is still open


def test_device_spellings(spark):
    macs = ["AA:BB:CC:DD:EE:01", "aa-bb-cc-dd-ee-01", "aa-bb-cc-dd-ee-01", "\taabbccddee02", "xx", "xX"]
    got = rows(devices.device_spellings(spark.createDataFrame([(m, 1) for m in macs] + [(None, 1)], PROBES)))
    assert got == [("AA:BB:CC:DD:EE:01", "aabbccddee01", 1), ("aa-bb-cc-dd-ee-01", "aabbccddee01", 2)]


def test_extreme_times_do_not_stop_extraction(spark):
    low, high = -(2**63), 2**63 - 1
    pairs = [("a", 0), ("a", 1000), ("far", -10), ("far", high), ("far", low), ("b", high), ("b", high - 5000)]
    got = rows(extract_visits(spark.createDataFrame(pairs, PROBES)))
    assert ("a", 0, 60, 60) in got and ("far", -10, 50, 60) in got and ("far", low, low + 60, 60) in got


def test_empty_mac_counts_in_estimates(spark):
    visits = spark.createDataFrame([("", 0, 60, 60), ("x", 5, 65, 60)], VISITS)
    assert customers.approx_active_customers(visits).first().customers_est == pytest.approx(2)
    assert customers.approx_cumulative_customers(visits).first().cumulative_est == pytest.approx(2)


def test_gap_fill_rounds_ties_up(spark):
    arrivals = [("a", 0, 0, 0)] * 1 + [("a", 60 * k + 30, 0, 0) for k in (2, 3) for _ in range(1)]
    visits = spark.createDataFrame(arrivals, VISITS)
    footfall = spark.createDataFrame([(0, 2), (120, 3)], "time bigint, num bigint")  # fitted factor 2.5
    assert rows(metrics.footfall_gap_fill(visits, footfall)) == [(180, 3)]


def test_visits_job_reads_json_lines_of_sightings(spark, scratch):
    pairs = [("a", 0), ("a", 1000), ("b", 5), ("b", 4000)]
    text = [json.dumps({"mac": m, "time": t}) for m, t in pairs] + ["not a sighting"]
    (scratch / "log.json").write_text("\n".join(text))
    got = jobs.visit_extraction_job(spark, str(scratch / "log.json"), str(scratch / "out"), "json")
    assert rows(got) == visits_by_walk(pairs)
    assert [r.line for r in spark.read.json(str(scratch / "out" / "rejected")).collect()] == ["not a sighting"]
    spark.createDataFrame(pairs, PROBES).write.parquet(str(scratch / "wrong"))
    with pytest.raises(ValueError, match="line_id"):
        jobs.visit_extraction_job(spark, str(scratch / "wrong"), str(scratch / "out2"))


@pytest.mark.parametrize("written", [False, True])
@pytest.mark.parametrize("stop_at", [1, 2])
def test_interrupted_merge_is_completed(spark, scratch, monkeypatch, stop_at, written):
    first, second = [("a", 0), ("a", 1000), ("b", 0), ("b", 90_000)], [("a", 500), ("c", 7), ("c", 9000), ("b", 100)]
    store = merge.VisitStore(spark, str(scratch / "store"))
    store.merge(spark.createDataFrame(first, PROBES))
    write, calls = merge.write_days, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == stop_at and not written:
            raise RuntimeError("stopped")
        write(*args)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "write_days", stopping)
    with pytest.raises(RuntimeError):
        store.merge(spark.createDataFrame(second, PROBES))
    monkeypatch.setattr(merge, "write_days", write)
    again = merge.VisitStore(spark, str(scratch / "store"))
    again.merge(spark.createDataFrame(second, PROBES))
    assert rows(again.visits()) == visits_by_walk(first + second)
    assert rows(again.sightings().select("mac", "time")) == sorted(first + second)


def test_in_order_batch_leaves_older_days_alone(spark, scratch):
    store = merge.VisitStore(spark, str(scratch / "store"))
    store.merge(spark.createDataFrame([("a", d * DAY + s) for d in range(4) for s in (0, 5000)], PROBES))
    days = store.current_days()
    before = {p: p.stat().st_mtime_ns for p in (scratch / "store" / "visits").rglob("*.parquet")}
    store.merge(spark.createDataFrame([("a", 4 * DAY), ("a", 4 * DAY + 5000)], PROBES))
    kept = [p for p in before if p.exists() and p.stat().st_mtime_ns == before[p]]
    assert {p.parent.name for p in kept} >= {"day=0", "day=1", "day=2"}
    assert {d for d, folder in store.current_days().items() if folder != days.get(d)} == {"day=3", "day=4"}
