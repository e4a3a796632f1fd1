"""Metrics of a visits stream that stops, is repeated and starts again. All visits are made up for the test."""

from __future__ import annotations

import pytest
from conftest import rows

from shopflow.operators import customers
from shopflow.plans import reports
from shopflow.streaming import metrics

DAY = 86_400
VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"
BATCHES = [
    [("a", 100, 160, 60), ("b", DAY + 5, DAY + 5, 0), ("c", 5 * DAY, 5 * DAY + 2000, 2000)],
    [("a", 5 * DAY + 1, 5 * DAY + 61, 60), ("a", 5 * DAY + 1, 5 * DAY + 61, 60)],
    [(None, None, None, None), ("d", None, 5, 5)],
    [("d", 5 * DAY + 7, None, None), (None, 5 * DAY + 8, 5 * DAY + 9, 1)],
    [("a", -3, 57, 60), ("c", 6 * DAY, 6 * DAY + 60, 60)],  # an earlier start moves every bucket
]


def deliver(spark, folder, number):
    spark.createDataFrame(BATCHES[number], VISITS).coalesce(1).write.parquet(f"{folder}/src/delivery={number}")


def follow(spark, folder):
    root = f"{folder}/run"
    metrics.run_per_second_stream(spark, f"{folder}/src/delivery=*", root, files_per_batch=1, report=metrics.summary_from_seconds)
    return root


def expected(spark, upto):
    data = [v for batch in BATCHES[:upto] for v in batch]
    return rows(customers.daily_summary(spark.createDataFrame(data, VISITS)))


def test_summary_is_current_after_each_restart(spark, scratch):
    for number in range(len(BATCHES)):
        deliver(spark, scratch, number)
        root = follow(spark, scratch)
        assert rows(metrics.read_result(spark, root)) == expected(spark, number + 1)


def test_a_stopped_batch_counts_once(spark, scratch, monkeypatch):
    deliver(spark, scratch, 0)
    root = follow(spark, scratch)
    deliver(spark, scratch, 1)

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(metrics, "_drop_replaced", stop)  # all is written, but the stream doesn't know
        with pytest.raises(Exception, match="stopped for the test"):
            follow(spark, scratch)
    follow(spark, scratch)
    assert rows(metrics.read_result(spark, root)) == expected(spark, 2)


def test_replaced_days_are_deleted_and_others_not_rewritten(spark, scratch):
    for number in range(len(BATCHES)):
        deliver(spark, scratch, number)
    root = follow(spark, scratch)
    assert rows(metrics.read_result(spark, root)) == expected(spark, len(BATCHES))
    left = {table: sorted(int(p.name) for p in (scratch / "run" / table).iterdir()) for table in ("seconds", "result")}
    assert len(left["result"]) == 2 and 1 not in left["seconds"]
    last = scratch / "run" / "seconds" / f"{max(left['seconds']):012d}"
    assert len(list(last.glob("day=*"))) < 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["arrivals", "bounce_rate", "entry_rate", "daily_summary"])
def test_stream_reports_equal_batch_reports(spark, data_dir, folder, name):
    path = str(data_dir / folder)
    batch = {"arrivals": reports.arrivals}.get(name) or getattr(reports, f"{name}_job")
    assert rows(getattr(metrics, f"streaming_{name}_report")(spark, path)) == rows(batch(spark, path))
