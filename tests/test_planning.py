"""Conversion, occupancy, retention and the arrivals forecast on small cases."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import rows

from shopflow.operators import planning
from shopflow.plans import reports

VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"
DAY, HOUR, WEEK = 86_400, 3600, 604_800


def visits(spark, data):
    return spark.createDataFrame(data, VISITS)


def test_conversion_funnel_counts_measured_minutes_only(spark):
    footfall = [(0, 5), (0, 8), (0, None), (60, None), (121, 9), (180, 2), (DAY, 0), (2 * DAY, 4)]
    stays = [(5, 60), (59, 1200), (61, 300), (185, 181), (DAY + 1, 60)]
    got = planning.conversion_funnel(
        visits(spark, [("a", t, t + s, s) for t, s in stays]), spark.createDataFrame(footfall, "time bigint, num bigint")
    )
    assert rows(got) == [(0, 10, 3, 2, 1, 0.3), (DAY, 0, 1, 0, 0, None), (2 * DAY, 4, 0, 0, 0, 0.0)]


def test_conversion_funnel_job_reads_the_raw_log(spark, data_dir):
    got = reports.conversion_funnel_job(spark, str(data_dir / "sf0.001")).collect()
    assert got and all(r.visits >= r.stayed >= r.deep for r in got) and sum(r.visits for r in got) > 0


def test_occupancy_equals_a_count_per_second(spark):
    rng = random.Random(3)
    data = [("abc"[rng.randrange(3)], a := DAY - 60 + rng.randrange(120), a + rng.randrange(-2, 12), 0) for _ in range(40)]
    data += [("a", None, 5, 5), ("a", 5, None, 5), ("b", -3, 2, 0), ("b", -3, 2, 0), ("c", 2, 4, 0), ("", 5 * DAY, 7 * DAY, 0)]
    present = defaultdict(set)
    for mac, a, b, _ in data:
        for t in range(a, b) if a is not None and b is not None and mac else ():
            present[t].add(mac)
    want = []
    for t in sorted(present):
        if want and want[-1][1] == t and want[-1][2] == len(present[t]):
            want[-1][1] = t + 1
        else:
            want.append([t, t + 1, len(present[t])])
    want.append([5 * DAY, 7 * DAY, 1])
    assert rows(planning.occupancy(visits(spark, data))) == [tuple(x) for x in want]
    assert planning.occupancy(visits(spark, [])).count() == 0


def test_retention(spark):
    data = [("z", 0, 0, 0), ("a", 10, 0, 60), ("a", 10, 0, 60), ("a", 2 * WEEK, 0, 60), ("b", 5, 0, 60), ("c", WEEK, 0, 60), ("c", None, 0, 60)]
    got = rows(planning.customer_retention(visits(spark, data)))
    assert got == [(0, 0, 2, 1.0), (0, 2, 1, 0.5), (WEEK, 0, 1, 1.0)]


def test_forecast_is_the_median_of_earlier_weeks(spark):
    counts = {0: 4, HOUR: 2, WEEK: 1, 2 * WEEK: 9, 2 * WEEK + HOUR: 1, 3 * WEEK: 50}
    hours = planning.arrivals_per_hour(visits(spark, [("a", t + 7, 0, 0) for t, n in counts.items() for _ in range(n)]))
    got = dict(rows(planning.arrivals_forecast(hours, 3 * WEEK)))
    assert len(got) == 168 and got[3 * WEEK] == 4.0 and got[3 * WEEK + HOUR] == 1.0 and got[3 * WEEK + 5 * HOUR] == 0.0
    assert rows(planning.arrivals_forecast(hours, 0)) == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_errs_less_than_the_week_before(spark, data_dir, size):
    folder = str(data_dir / size)
    got = rows(reports.arrivals_forecast_job(spark, folder))
    before = dict(rows(planning.arrivals_per_hour(spark.read.parquet(f"{folder}/visits.parquet"))))
    assert len(got) == 168
    assert sum(abs(f - n) for _, n, f in got) <= sum(abs(before.get(t - WEEK, 0) - n) for t, n, _ in got)


def test_jobs_accept_empty_visits(spark, scratch):
    visits(spark, []).write.parquet(f"{scratch}/visits.parquet")
    for job in (reports.arrivals_forecast_job, reports.customer_return_job, reports.occupancy_job, reports.customer_retention_job):
        assert job(spark, str(scratch)).count() == 0


def test_return_chances_are_shares_of_similar_customers(spark):
    now = 3 * WEEK
    came, stayed_away = [f"c{i}" for i in range(20)], [f"s{i}" for i in range(40)]
    data = [(m, t, 0, 60) for m in came for t in (0, DAY, now, now)] + [(m, WEEK, 0, 60) for m in stayed_away]
    data += [("new", now, 0, 60), ("late", now + 1, 0, 60), ("s0", now + WEEK, 0, 60), ("s1", now + WEEK + 1, 0, 60), ("bounced", 0, 0, 0), ("s2", None, 0, 60)]
    got = {r.mac: r for r in planning.return_chances(visits(spark, data), now).collect()}
    assert set(got) == {*came, *stayed_away, "new"}
    assert got["c0"].visits == 3 and got["s0"].returned and not got["s1"].returned
    prior = planning.PRIOR / 3  # a third of all customers returned
    assert got["c0"].chance == pytest.approx((20 + prior) / (20 + planning.PRIOR))
    assert got["s0"].chance == got["new"].chance == pytest.approx(prior / (40 + planning.PRIOR))


def test_return_chances_without_an_earlier_week(spark):
    data = [("a", -(2**63), 0, 60), ("b", 5, 0, 60)]
    assert rows(planning.return_chances(visits(spark, data), -(2**63))) == [("a", 1, False, 0.5)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_return_chances_beat_the_average(spark, data_dir, size):
    folder = str(data_dir / size)
    got = reports.customer_return_job(spark, folder).collect()
    seen = spark.read.parquet(f"{folder}/visits.parquet").where("stay_time > 0 and in_time is not null").select("mac", "in_time").collect()
    last = max(t for _, t in seen)
    known = {m for m, t in seen if t <= last - 2 * WEEK}
    share = len(known & {m for m, t in seen if last - 2 * WEEK < t <= last - WEEK}) / len(known)
    assert sum((r.chance - r.returned) ** 2 for r in got) <= sum((share - r.returned) ** 2 for r in got)
    mean = {came: sum(r.chance for r in got if r.returned is came) / sum(r.returned is came for r in got) for came in (True, False)}
    assert mean[True] > mean[False]
