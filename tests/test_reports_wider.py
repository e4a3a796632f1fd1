"""Campaigns, corrections, pseudonyms, level changes, rolling and sketched figures against plain versions."""

from __future__ import annotations

import hmac
import itertools
import math
import random
import re

from conftest import rows

from shopflow.operators import campaigns, changes, cleaning, customers, metrics
from shopflow.operators.visits import extract_visits
from shopflow.plans import jobs, reports
from shopflow.sources.tables import load

VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"
DAY = 86_400
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def test_campaigns_equal_all_pairs(spark):
    rng = random.Random(5)
    stays = [(rng.choice("abc"), a := rng.randrange(10**6), a + rng.choice([0, 60, 5000, 90_000, 10**6]), 7) for _ in range(150)]
    stays += [("d", LEAST, MOST, 0), ("d", None, 5, 0), ("d", 5, None, 0), ("d", 9, 4, 0), stays[0]]
    periods = [(n, a := rng.randrange(10**6), a + rng.choice([1, 3600, 70_000, 400_000])) for n in range(40)]
    periods += [(90, -(10**7), -(10**7) + 5), (91, 7, 7)]
    got = campaigns.campaign_report(spark.createDataFrame(stays, VISITS), spark.createDataFrame(periods, "campaign long, start_time long, end_time long"))
    want = []
    for n, start, end in periods:
        inside = [(m, min(b, end) - max(a, start)) for m, a, b, _ in stays if a is not None and b is not None and a < b and a < end and start < b and start < end]
        want.append((n, start, end, len(inside), len({m for m, _ in inside}), sum(s for _, s in inside)))
    assert rows(got) == sorted(want)


def test_last_known_value_crosses_days(spark):
    times = spark.createDataFrame([(t, "x") for t in (-5, 0, 10, 5 * DAY, 5 * DAY + 7)], "time long, tag string")
    series = spark.createDataFrame([(0, 1), (9, 2), (5 * DAY + 7, 3)], "time long, num long")
    got = {r.time: r.known and tuple(r.known) for r in metrics.last_known(times, series).collect()}
    assert got == {-5: None, 0: (0, 1), 10: (9, 2), 5 * DAY: (9, 2), 5 * DAY + 7: (5 * DAY + 7, 3)}


def test_stay_percentiles_keep_their_bound(spark, data_dir):
    visits = load(spark, str(data_dir / "sf0.01"), "visits")
    stays: dict[int, list[int]] = {}
    for t, stay in rows(metrics.assign_buckets(visits, DAY, keep=["stay_time"]).select("time", "stay_time")):
        stays.setdefault(t, []).append(stay)
    got = reports.stay_percentiles(spark, str(data_dir / "sf0.01")).collect()
    assert {r.time for r in got} == set(stays)
    for r in got:
        known = [s for s in stays[r.time] if s is not None]
        assert r.stays == len(known)
        for q, value in ((0.5, r.median_stay), (0.9, r.p90_stay)):
            assert value in known
            assert sum(s < value for s in known) <= (q + 0.02) * len(known)
            assert sum(s <= value for s in known) >= (q - 0.02) * len(known)
    none = metrics.stay_percentiles(spark.createDataFrame([("a", 5, 5, None)], VISITS))
    assert rows(none) == [(5, 0, None, None)]


def test_corrections_turn_old_visits_into_new_ones(spark, data_dir, scratch):
    probes = load(spark, str(data_dir / "sf0.001"), "probes")
    known = probes.where("time % 10 <> 0")
    old, new = ({(r.mac, r.in_time): r.stay_time for r in extract_visits(p).collect()} for p in (known, probes))
    got = jobs.visit_corrections_job(spark, known, probes, str(scratch)).collect()
    assert {r.change for r in got} == {"added", "removed", "changed"}
    for r in got:
        assert old.pop((r.mac, r.in_time), None) == r.old_stay_time != r.new_stay_time
        if r.new_stay_time is not None:
            old[r.mac, r.in_time] = r.new_stay_time
    assert old == new


def test_pseudonyms_are_keyed_digests(spark):
    visits = spark.createDataFrame([("aa:É", 1, 2, 1), ("AA:É", None, 2, None), ("", 1, 2, 1), (None, 1, 2, 1)], VISITS)
    for key in ("made-up key", "k" * 100):
        got = [r.device for r in cleaning.pseudonymised(visits, key).collect()]
        assert got == [hmac.digest(key.encode(), m.encode(), "sha256").hex() if m is not None else None for m in ("aa:É", "AA:É", "", None)]


def test_level_changes_equal_trying_all_cuts(spark):
    def cost(run):
        mean = sum(run) / len(run)
        return 10 + sum(2 * x * math.log(x / mean) for x in run)

    rng = random.Random(1)
    for _ in range(6):
        nums = [rng.choice([5, 9, 30, 60]) for _ in range(8)]
        cuts = [c for n in range(8) for c in itertools.combinations(range(1, 8), n)]
        best = min(cuts, key=lambda c: (round(sum(cost(nums[a:b]) for a, b in itertools.pairwise([0, *c, 8])), 6), len(c), c))
        got = changes.level_changes(spark.createDataFrame([(DAY * i, n) for i, n in enumerate(nums)], "time long, num long"))
        assert [r.time // DAY for r in got.orderBy("time").collect()] == [0, *best]
    steady = changes.level_changes(spark.createDataFrame([(DAY * i, 40) for i in range(9)], "time long, num long"))
    assert rows(steady) == [(0, 8 * DAY, 9, 40.0, None)]


def test_bucket_reports_take_any_times(spark):
    data = [("a", LEAST, LEAST + 60, 60), ("a", 0, 60, 60), ("b", MOST, None, 60), ("b", LEAST, MOST, 5), ("c", -DAY, 5, 1200)]
    visits = spark.createDataFrame(data, VISITS)
    assert sum(r.visit_num for r in metrics.bounce_rate(visits).collect()) >= 5
    for report in (customers.daily_summary, customers.calendar_daily_summary, customers.rolling_customers, customers.returning_interval, metrics.departures, metrics.visit_totals, metrics.busiest_buckets):
        assert report(visits).count() > 0
    assert rows(cleaning.visits_quarantine(visits)) == sorted([data[2], data[3], data[4]], key=lambda r: r[:2])
    assert rows(customers.rolling_customers(spark.createDataFrame([("a", 0, 1, 1), ("b", 8 * DAY, 1, 1), ("a", 3 * DAY, 1, 1)], VISITS))) == [(0, 1), (2 * DAY, 1), (3 * DAY, 1), (7 * DAY, 2), (8 * DAY, 2)]


def test_command_line_reports(spark, data_dir, scratch):
    visits = str(data_dir / "sf0.001" / "visits.parquet")
    (scratch / "key").write_text("made-up key\n")
    (scratch / "campaigns").write_text('{"campaign":1,"start_time":1740960000,"end_time":1743379200}\n')
    extra = {"totals": [], "changes": [], "campaigns": ["--campaigns", f"{scratch}/campaigns"], "pseudonyms": ["--key-file", f"{scratch}/key"]}
    for job, more in extra.items():
        jobs.run(spark, jobs.parser().parse_args([job, "--visits", visits, "--out", str(scratch / "out"), *more]))
    written = {p.name: spark.read.text(str(p)).count() for p in (scratch / "out").iterdir()}
    assert set(written) == {"visit_totals", "arrivals_change", "campaigns", "visits_pseudonymised"}
    assert written["visits_pseudonymised"] == spark.read.parquet(visits).count() and written["campaigns"] == 1


def test_campaigns_of_a_visit_are_counted_where_the_visit_is(spark):
    visits = spark.range(50_000).selectExpr("cast(id % 9000 as string) as mac", "id % 5000 as in_time", "id % 5000 + 100 as out_time")
    periods = spark.range(40).selectExpr("id as campaign", "id * 10 as start_time", "id * 10 + 6000 as end_time")
    report = campaigns.campaign_report(visits, periods)
    found = report.orderBy("campaign").first()
    assert (found.visits, found.customers, found.shop_time) == (50_000, 9000, 5_000_000)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(campaign#\w+, mac#", plan)
