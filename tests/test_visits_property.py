"""Property: extraction equals the sequential walk on arbitrary sighting sets."""

from __future__ import annotations

from brute import visits_by_walk
from conftest import rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators.visits import extract_visits

gaps = st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=40)
devices = st.dictionaries(st.sampled_from(["a", "A", " a", "b", "c"]), gaps, min_size=1, max_size=4)


def _pairs(devs, start=86_000):
    out = []
    for mac, steps in devs.items():
        t = start
        for g in steps:
            t += g
            out.append((mac, t))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(devs=devices, keep_last=st.booleans(), block=st.sampled_from([1, 2, 256]))
def test_extraction_equals_walk(spark, devs, keep_last, block):
    pairs = _pairs(devs)
    df = spark.createDataFrame(pairs, "mac string, time bigint")
    got = rows(extract_visits(df, keep_last=keep_last, split_s=600, block=block))
    assert got == visits_by_walk(pairs, keep_last=keep_last)
