"""Companion devices against a comparison of all pairs, on small made-up sightings."""

from __future__ import annotations

import random
from itertools import combinations

from conftest import rows

from shopflow.operators import companions
from shopflow.operators.companions import companion_devices

DAY = 86_400


def plain(data):
    """All pairs of devices, compared set by set."""
    cells = {}
    for mac, time in data:
        if mac is not None and time is not None:
            cells.setdefault(mac, set()).add(time // 300)
    out = []
    for a, b in combinations(sorted(cells, key=str.encode), 2):
        shared, either = cells[a] & cells[b], cells[a] | cells[b]
        if len({c // 288 for c in shared}) >= 3 and 2 * len(shared) >= len(either):
            out.append((a, b, len(shared), len(shared) / len(either)))
    return out


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(11)
    data = [(None, 5), ("x", None), ("", 0), ("", DAY), ("", -DAY)]
    data += [("always", t) for t in range(-DAY, 4 * DAY, 300)]
    for group in range(25):  # devices that keep a varying share of their group's times
        times = [rng.randrange(-DAY, 5 * DAY) for _ in range(rng.randrange(3, 12))]
        for member in range(4):
            own = [t for t in times if rng.random() < 0.85] + [rng.randrange(5 * DAY) for _ in range(rng.randrange(3))]
            data += [(f"{group}é{member}", t) for t in own * 2]
    want = plain(data)
    assert len(want) > 20
    assert rows(companion_devices(spark.createDataFrame(data, "mac string, time bigint"))) == want


def test_bounds_are_included_and_extreme_times_count(spark):
    low, high = -(2**63), 2**63 - 1
    half = [("a", d * DAY) for d in range(3)] + [("b", d * DAY + 299) for d in range(6)]
    two_days = [("c", t + 10 * DAY) for t in (0, 300, DAY)] + [("d", t + 10 * DAY) for t in (0, 300, DAY)]
    far = [(m, t) for m in "ef" for t in (low, 50 * DAY, high)]
    got = rows(companion_devices(spark.createDataFrame(half + two_days + far, "mac string, time bigint")))
    assert got == [("a", "b", 3, 0.5), ("e", "f", 3, 1.0)]


def test_devices_that_only_meet_now_and_then_are_not_compared(spark):
    rng = random.Random(5)
    cells = [d * 288 + c for d in range(12) for c in range(20)]
    data = [(f"m{i}", 300 * c) for i in range(400) for c in rng.sample(cells, 8)]
    probes = spark.createDataFrame(data, "mac string, time bigint")
    days = companions._device_days(probes)
    compared = companions._short_candidates(days, 3).union(companions._long_candidates(days)).count()
    assert compared < 100  # of 79,800 pairs, about a quarter of which meet


def test_devices_with_many_cells(spark):
    rng = random.Random(8)
    data = []
    for size in (40, 63, 64, 90, 128, 200):
        times = [300 * (288 * rng.randrange(6) + rng.randrange(288)) for _ in range(size)]
        for member in range(5):
            data += [(f"{size}-{member}", t) for t in times if rng.random() < 0.5 + member / 10]
    want = plain(data)
    assert len(want) > 10
    assert rows(companion_devices(spark.createDataFrame(data, "mac string, time bigint"))) == want


def test_no_sightings(spark):
    assert companion_devices(spark.createDataFrame([], "mac string, time bigint")).count() == 0
