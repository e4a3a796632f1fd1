from __future__ import annotations

import random

import pytest
from conftest import rows

from shopflow.operators import customers

SCHEMA = "mac string, in_time bigint, out_time bigint, stay_time bigint"
# Hand-traced daily summary input: (mac, in_time, stay_time).
DAILY = [
    ("a", 1000, 60),
    ("b", 2000, 1200),
    ("a", 3000, 300),
    ("z", 4000, 0),
    ("c", 87400, 180),
    ("a", 90000, 1260),
    ("d", 100000, 600),
]


def _visits(spark, data):
    return spark.createDataFrame(
        [(m, t, t + s if None not in (t, s) else None, s) for m, t, s in data], SCHEMA
    )


def test_daily_summary_hand_traced(spark):
    got = rows(customers.daily_summary(_visits(spark, DAILY)))
    assert got == [
        (1000, 0.6, 0.2, 348.0, 3, 0, 5),
        (87400, 0.33, 0.33, 680.0, 1, 2, 3),
    ]


def test_customer_pieces_agree_with_summary(spark):
    v = _visits(spark, DAILY)
    assert rows(customers.new_customers(v)) == [(1000, 3), (87400, 1)]
    assert rows(customers.returning_customers(v)) == [(1000, 0), (87400, 2)]
    assert rows(customers.active_customers(v)) == [(1000, 3), (87400, 3)]
    assert rows(customers.cumulative_customers(v)) == [(1000, 3), (87400, 4)]
    assert rows(customers.average_stay(v)) == [(1000, 348.0), (87400, 680.0)]
    assert rows(customers.customer_first_visit(v)) == [
        ("a", 1000, 1000),
        ("b", 2000, 1000),
        ("c", 87400, 1000),
        ("d", 100000, 87400),
    ]


def test_empty_day_is_left_out(spark):
    v = _visits(spark, [("a", 1000, 60), ("b", 200000, 60)])
    assert [r.time for r in customers.daily_summary(v).collect()] == [1000, 173800]


def test_null_stay_counts_only_as_a_visit(spark):
    v = _visits(spark, [("a", 1000, 60), ("b", 1500, None), ("c", 2000, 300)])
    ((row),) = customers.daily_summary(v).collect()
    assert row.customer_num == 3
    assert row.avg_stay_time == 180.0
    assert row.jump_out_rate == 0.33


def test_half_open_and_calendar_days(spark):
    v = _visits(spark, DAILY)
    half = {r.time: r.customer_num for r in customers.daily_summary(v, closed="left").collect()}
    assert half == {1000: 4, 87400: 3}
    cal = {r.time: (r.customer_num, r.new_num) for r in customers.calendar_daily_summary(v).collect()}
    # on the calendar grid c (87400) is inside the second day, so it is new there
    assert cal == {0: (4, 2), 86400: (3, 2)}


def test_visit_counts_per_device(spark):
    v = _visits(spark, DAILY + [("a", None, 60)])
    got = {r.mac: (r.visits, r.customer_visits, r.first_in_time, r.last_in_time) for r in customers.customer_visit_counts(v).collect()}
    assert got["a"] == (3, 3, 1000, 90000)
    assert got["z"] == (1, 0, 4000, 4000)


def _random_visits(seed, n=4000):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        mac = f"m{rng.randint(0, 1500)}"
        t = 1_740_960_000 + rng.randint(0, 6 * 86_400)
        out.append((mac, t, rng.choice([0, 60, 180, 300, 1260, -60])))
    return out


def test_new_customers_sum_to_customers(spark):
    data = _random_visits(3)
    v = _visits(spark, data)
    total = sum(r.new_num for r in customers.new_customers(v).collect())
    assert total == len({m for m, _, s in data if s > 0})


@pytest.mark.parametrize("lg_k", [14])
def test_approximate_counts_within_five_percent(spark, lg_k):
    v = _visits(spark, _random_visits(9))
    exact = dict(rows(customers.active_customers(v)))
    approx = dict(rows(customers.approx_active_customers(v, lg_k=lg_k)))
    assert exact.keys() == approx.keys()
    for t, n in exact.items():
        assert abs(approx[t] - n) <= 0.05 * n
    exact_cum = dict(rows(customers.cumulative_customers(v)))
    approx_cum = dict(rows(customers.approx_cumulative_customers(v, lg_k=lg_k)))
    assert exact_cum.keys() == approx_cum.keys()
    for t, n in exact_cum.items():
        assert abs(approx_cum[t] - n) <= 0.05 * n


def test_approximate_zero_is_zero(spark):
    v = _visits(spark, [("a", 1000, 0), ("b", 1100, -60)])
    assert rows(customers.approx_active_customers(v)) == [(1000, 0.0)]
    assert rows(customers.approx_cumulative_customers(v)) == [(1000, 0.0)]


def test_hourly_summary_buckets(spark):
    v = _visits(spark, [("a", 0, 60), ("b", 3600, 60), ("c", 5000, 1300)])
    got = {r.time: (r.customer_num, r.new_num, r.old_num) for r in customers.hourly_summary(v).collect()}
    assert got == {0: (2, 2, 0), 3600: (2, 1, 1)}


def test_empty_visits_give_empty_reports_with_schema(spark):
    from shopflow.operators import metrics

    v = spark.createDataFrame([], SCHEMA)
    footfall = spark.createDataFrame([], "time bigint, num bigint")
    reports = {
        "daily": (customers.daily_summary(v), "time:bigint,jump_out_rate:double,deep_in_rate:double,"
                  "avg_stay_time:double,new_num:bigint,old_num:bigint,customer_num:bigint"),
        "bounce": (metrics.bounce_rate(v), "time:bigint,jump_rate:double,jump_num:bigint,visit_num:bigint"),
        "entry": (metrics.entry_rate(v, footfall), "time:bigint,num:bigint,in_rate:double"),
        "departures": (metrics.departures(v), "time:bigint,num:bigint"),
        "cumulative": (customers.cumulative_customers(v), "time:bigint,cumulative:bigint"),
    }
    for name, (df, schema) in reports.items():
        assert df.count() == 0, name
        assert ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema) == schema, name
    ((factor, minutes),) = rows(metrics.footfall_factor_fit(v, footfall))
    assert (factor, minutes) == (None, 0)
