from __future__ import annotations

import random

from brute import closed_buckets, rate
from conftest import rows

from shopflow.operators import buckets, metrics

VISITS = [
    ("m1", 1000, 1180, 180),
    ("m2", 1060, 1120, 60),
    ("m3", 1300, 2500, 1200),
    ("m4", 1301, 1482, 181),
    ("m1", 2200, 2260, 60),
]
SCHEMA = "mac string, in_time bigint, out_time bigint, stay_time bigint"


def _visits(spark, data=VISITS):
    return spark.createDataFrame(data, SCHEMA)


def test_arrivals_and_entry_rate(spark):
    v = _visits(spark)
    assert rows(metrics.arrivals(v)) == [(1000, 2), (1060, 1), (1240, 1), (1300, 2), (2140, 1), (2200, 1)]
    footfall = spark.createDataFrame(
        [(1000, 16), (1060, 4), (1240, 10), (1300, 14), (2140, 6), (2200, 8)], "time bigint, num bigint"
    )
    got = rows(metrics.entry_rate(v, footfall))
    assert got == [
        (1000, 2, 0.13),
        (1060, 1, 0.25),
        (1240, 1, 0.10),
        (1300, 2, 0.14),
        (2140, 1, 0.17),
        (2200, 1, 0.13),
    ]


def test_bounce_rate_closed_buckets(spark):
    got = rows(metrics.bounce_rate(_visits(spark)))
    assert got == [(1000, 0.67, 2, 3), (1300, 0.0, 0, 2), (1900, 1.0, 1, 1), (2200, 1.0, 1, 1)]


def test_bounce_rate_half_open_buckets(spark):
    got = {r.time: r.visit_num for r in metrics.bounce_rate(_visits(spark), closed="left").collect()}
    assert got == {1000: 2, 1300: 2, 2200: 1}


def test_departures_default_bounds(spark):
    assert rows(metrics.departures(_visits(spark))) == [(1180, 1), (1480, 1), (2080, 1)]


def test_departure_bounds_break_ties(spark):
    data = [("a", 1000, 1300, 300), ("b", 1000, 1060, 60), ("c", 2000, 2060, 60), ("d", 2000, 2500, 500)]
    assert rows(buckets.departure_bounds(_visits(spark, data))) == [(1060, 2500)]


def test_departures_empty_when_last_leaves_first(spark):
    data = [("a", 1000, 5000, 4000), ("b", 1100, 1160, 60)]
    assert metrics.departures(_visits(spark, data)).count() == 0


def test_departures_full_range_loses_nothing(spark):
    v = _visits(spark)
    total = sum(r.num for r in metrics.departures(v, bounds="full", closed="left").collect())
    assert total == len(VISITS)


def test_rate_rounds_half_up(spark):
    data = [(f"d{i}", 1000, 1060 if i < 7 else 2000, 60 if i < 7 else 1000) for i in range(40)]
    (row,) = metrics.bounce_rate(_visits(spark, data)).collect()
    assert (row.jump_num, row.visit_num, row.jump_rate) == (7, 40, 0.18)


def test_footfall_missing_zero_or_repeated(spark):
    v = _visits(spark, [("a", 1000, 1060, 60), ("b", 1060, 1120, 60), ("c", 1150, 1210, 60), ("d", 1240, 1300, 60)])
    footfall = spark.createDataFrame(
        [(1060, 0), (1120, 5), (1120, 10), (1120, None), (1000, None)], "time bigint, num bigint"
    )
    got = {r.time: r.in_rate for r in metrics.entry_rate(v, footfall).collect()}
    # 1060 and 1240 lie on boundaries; bucket 1120 holds one visit against a count of 10
    assert got == {1000: None, 1060: None, 1120: 0.1, 1180: None, 1240: None}


def test_null_in_time_ignored_and_repeats_counted(spark):
    data = VISITS + [("x", None, 5, 5), VISITS[0]]
    got = dict(rows(metrics.arrivals(_visits(spark, data))))
    assert got[1000] == 3


def test_arrivals_match_brute_force(spark):
    rng = random.Random(5)
    data = [(f"d{i % 17}", 10_000 + rng.randint(0, 2_000) // 10 * 10, 0, 60) for i in range(300)]
    data = [(m, t, t + s, s) for m, t, _, s in data]
    got = dict(rows(metrics.arrivals(_visits(spark, data), width_s=60)))
    want: dict[int, int] = {}
    labels = closed_buckets([t for _, t, _, _ in data], 60)
    for _, t, _, _ in data:
        for lab in labels[t]:
            want[lab] = want.get(lab, 0) + 1
    assert got == want


def test_half_open_counts_sum_to_rows(spark):
    v = _visits(spark)
    assert sum(r.num for r in metrics.arrivals(v, closed="left").collect()) == len(VISITS)


def test_calendar_bounds(spark):
    v = _visits(spark, [("a", 86_400 * 3 + 500, 0, 0), ("b", 86_400 * 4 + 7, 0, 0)])
    assert rows(buckets.calendar_bounds(v, 86_400)) == [(86_400 * 3, 86_400 * 4 + 7)]


def test_estimated_footfall_factor(spark):
    arr = spark.createDataFrame([(0, 1), (60, 2), (360, 1), (420, 3)], "time bigint, num bigint")
    got = rows(metrics.estimate_footfall(arr))
    assert got == [(0, 4), (60, 10), (360, 10), (420, 12)]
    assert rows(metrics.estimate_footfall(arr, 2)) == [(0, 2), (60, 4), (360, 2), (420, 6)]


def test_factor_fit_and_gap_fill(spark):
    data = [("a", 0, 60, 60), ("b", 0, 60, 60), ("c", 100, 160, 60), ("d", 200, 260, 60), ("e", 245, 305, 60)]
    v = _visits(spark, data)
    # arrivals: 0 -> 2, 60 -> 1 (100), 180 -> 1 (200), 240 -> 1 (245)
    footfall = spark.createDataFrame([(0, 10), (60, 4), (60, None), (180, None)], "time bigint, num bigint")
    ((factor, minutes),) = rows(metrics.footfall_factor_fit(v, footfall))
    assert minutes == 2
    assert abs(factor - (2 * 10 + 1 * 4) / (2 * 2 + 1 * 1)) < 1e-12
    filled = rows(metrics.footfall_gap_fill(v, footfall))
    assert filled == [(180, round(factor)), (240, round(factor))]
    assert rate(7, 40) == 0.18


def test_factor_fit_without_overlap(spark):
    v = _visits(spark, [("a", 0, 60, 60)])
    footfall = spark.createDataFrame([(999, 10)], "time bigint, num bigint")
    assert rows(metrics.footfall_factor_fit(v, footfall)) == [(None, 0)]
    assert metrics.footfall_gap_fill(v, footfall).count() == 0


def test_classify_and_between(spark):
    v = _visits(spark, VISITS + [("n", 1000, None, None)])
    flags = {(r.mac, r.in_time): (r.is_bounce, r.is_deep, r.is_customer) for r in metrics.classify_visits(v).collect()}
    assert flags[("m3", 1300)] == (False, True, True)
    assert flags[("n", 1000)] == (None, None, None)
    assert metrics.visits_between(v, 1060, 1300).count() == 2


def test_assign_buckets_boundary_rows_twice(spark):
    got = rows(buckets.assign_buckets(_visits(spark), 300).select("mac", "in_time", "time"))
    assert ("m3", 1300, 1000) in got and ("m3", 1300, 1300) in got
    assert sum(1 for r in got if r[0] == "m4") == 1


def test_stay_distribution_counts_each_stay(spark):
    got = rows(metrics.stay_distribution(_visits(spark)))
    assert got == [(1000, 60, 2), (1000, 180, 1), (1000, 181, 1), (1000, 1200, 1)]


def test_busiest_buckets_rank_within_day(spark):
    data = [(f"d{i}", 1000 + t, 1060 + t, 60) for i, t in enumerate([0, 10, 20, 300, 310, 600, 900, 86_400, 86_410])]
    got = rows(metrics.busiest_buckets(_visits(spark, data), k=2))
    # 1000 holds three arrivals, 1300 two, and the boundary arrival at 1300 also counts in 1000
    assert got == [(1000, 1000, 4, 1), (1000, 1300, 3, 2), (87_400, 87_400, 2, 1)]


def test_footfall_outages_across_days(spark):
    minutes = [0, 60, 120, 600, 660, 86_340, 86_400 + 180, 86_400 + 240, 86_400 + 243]
    footfall = spark.createDataFrame([(t, 5) for t in minutes] + [(300, None)], "time bigint, num bigint")
    got = rows(metrics.footfall_outages(footfall))
    assert got == [(120, 600, 7), (660, 86_340, 1427), (86_340, 86_580, 3)]
