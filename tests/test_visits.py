from __future__ import annotations

import random

import pytest
from brute import sort_key, visits_by_walk
from conftest import rows

from shopflow.operators.visits import clean_probes, extract_visits, visits_with_last

# Hand-traced cases: device -> sighting times, and the visits they give.
CASES = {
    "a": ([1000], []),
    "b": ([1000, 1000], []),
    "c": ([1000, 1100, 1200], []),
    "d": ([1000, 2000], [(1000, 1060, 60)]),
    "e": ([1000, 1120, 5000], [(1000, 1180, 180)]),
    "f": ([1000, 1121, 5000], [(1000, 1060, 60), (1121, 1181, 60)]),
    "g": ([1000, 1001, 1240, 5000], [(1000, 1300, 300)]),
    "h": ([1000, 1001, 1241, 5000], [(1000, 1180, 180), (1241, 1301, 60)]),
    "i": (list(range(1000, 2201, 120)) + [9000], [(1000, 2260, 1260)]),
    "j": ([1000, 1130, 1245, 1480, 5000], [(1000, 1060, 60), (1130, 1310, 180), (1480, 1540, 60)]),
    "k": ([5000, 1120, 1000, 1120, 1000], [(1000, 1180, 180)]),
}


def _probes(spark, pairs):
    return spark.createDataFrame(pairs, "mac string, time bigint")


def test_hand_traced_cases(spark):
    pairs = [(m, t) for m, (ts, _) in CASES.items() for t in ts]
    got = rows(extract_visits(_probes(spark, pairs)))
    want = sorted(((m, *v) for m, (_, vs) in CASES.items() for v in vs), key=sort_key)
    assert got == want


def test_keep_last(spark):
    pairs = [(m, t) for m in "abc" for t in CASES[m][0]]
    got = rows(extract_visits(_probes(spark, pairs), keep_last=True))
    assert got == [("c", 1000, 1300, 300)]


def test_last_visit_flag(spark):
    pairs = [(m, t) for m, (ts, _) in CASES.items() for t in ts]
    flagged = visits_with_last(_probes(spark, pairs))
    assert flagged.where("is_last").count() == len({m for m, (ts, _) in CASES.items() if len(set(ts)) > 1})


def _random_sightings(seed, devices=12, n=2500):
    rng = random.Random(seed)
    pairs = []
    for d in range(devices):
        mac = f"dev{d}" if d % 4 else f"DEV{d} "  # case and padding make distinct devices
        t = rng.randint(0, 50_000)
        for _ in range(n // devices):
            t += rng.choice([0, 1, 30, 90, 119, 120, 121, 150, 200, 239, 240, 241, 600, 5000, 90_000])
            pairs.append((mac, t))
    pairs += [(None, 5), ("dev1", None), (None, None)]
    pairs += pairs[:50]  # exact repeats
    rng.shuffle(pairs)
    return pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_sequential_walk(spark, seed):
    pairs = _random_sightings(seed)
    df = _probes(spark, pairs)
    assert rows(extract_visits(df)) == visits_by_walk(pairs)
    assert rows(extract_visits(df, keep_last=True)) == visits_by_walk(pairs, keep_last=True)


def test_other_poll_step(spark):
    pairs = _random_sightings(7)
    got = rows(extract_visits(_probes(spark, pairs), poll_s=60, backoff_s=30))
    assert got == visits_by_walk(pairs, poll_s=60, backoff_s=30)


def test_split_width_does_not_change_result(spark):
    pairs = _random_sightings(11)
    df = _probes(spark, pairs)
    assert rows(extract_visits(df, split_s=3_600)) == rows(extract_visits(df, split_s=10**12))


def test_repeats_are_found_without_a_table_of_all_sightings(spark):
    day = 86_400
    pairs = [("a", t) for t in (0, 0, 60, day - 1, day - 1, day, day, day + 90, 3 * day, 3 * day, 3 * day)] + [("b", 5), ("b", 5)]
    df = _probes(spark, pairs)
    clean = clean_probes(df)
    assert rows(clean) == sorted(set(pairs))
    assert rows(extract_visits(df)) == visits_by_walk(pairs)
    # A hash table of distinct sightings grows with the files that one task reads.
    assert "Aggregate" not in clean._jdf.queryExecution().executedPlan().toString()


def test_negative_and_millisecond_clock_values(spark):
    pairs = [("x", -500), ("x", -400), ("x", 100), ("x", 1_741_000_000_000), ("x", 1_741_000_000_100)]
    assert rows(extract_visits(_probes(spark, pairs))) == visits_by_walk(pairs)


def test_consequences_of_the_rule(spark, data_dir):
    visits = extract_visits(spark.read.parquet(str(data_dir / "sf0.001" / "probes.parquet")))
    got = visits.collect()
    assert got, "the sample sightings yield visits"
    for r in got:
        assert (r.stay_time - 60) % 120 == 0
        assert r.out_time == r.in_time + r.stay_time
    by_mac = {}
    for r in got:
        by_mac.setdefault(r.mac, []).append((r.in_time, r.out_time))
    for spans in by_mac.values():
        spans.sort()
        for (_, out1), (in2, _) in zip(spans, spans[1:]):
            assert out1 < in2, "visits of one device do not overlap"


def test_clean_probes_keeps_exact_values(spark):
    pairs = [("aa", 1), ("AA", 1), (" aa", 1), ("aa", 1), (None, 1), ("aa", None)]
    assert rows(clean_probes(_probes(spark, pairs))) == sorted([(" aa", 1), ("AA", 1), ("aa", 1)], key=sort_key)


def test_empty_input(spark):
    df = _probes(spark, [])
    out = extract_visits(df)
    assert out.count() == 0
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "bigint", "bigint", "bigint"]


@pytest.mark.parametrize("block", [1, 3, 64])
def test_blocked_fold_matches(spark, block):
    pairs = _random_sightings(13)
    df = _probes(spark, pairs)
    assert rows(extract_visits(df, block=block)) == visits_by_walk(pairs)
    assert rows(extract_visits(df, keep_last=True, block=block)) == visits_by_walk(pairs, keep_last=True)


def test_three_minute_beacon(spark):
    # a fixed beacon pinging every 180 s never pauses 240 s: one chunk in which every ping starts a visit
    pairs = [("beacon", 1_000_000 + 180 * i) for i in range(6_000)] + [("shopper", 5), ("shopper", 500)]
    df = _probes(spark, pairs)
    got = rows(extract_visits(df))
    assert got == visits_by_walk(pairs)
    assert len(got) == 6_000 - 1 + 1
