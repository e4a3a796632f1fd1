from __future__ import annotations

import json

from conftest import rows

from shopflow.operators.customers import daily_summary
from shopflow.sources import sinks, tables

# Log lines made up for the test: valid forms first, then each kind of bad line.
LINES = [
    (1, '{"mac":"aa:bb","time":1741000000}', ("aa:bb", 1741000000)),
    (2, '{"mac":"aa:bb","time":"1741000001"}', ("aa:bb", 1741000001)),
    (3, '{ "time" : 5 , "mac" : "AA-BB" , "rssi" : -40, "sensor": {"id": "s-1"} }', ("AA-BB", 5)),
    (4, '{"mac":" pad\\t","time":"-7"}', (" pad\t", -7)),
    (5, '{"mac":"q\\"uote ÿ","time":9223372036854775807}', ('q"uote ÿ', 9223372036854775807)),
    (6, '{"mac":"aa:bb","time":1741000000}', ("aa:bb", 1741000000)),
    (10, "", None),
    (11, "   ", None),
    (12, '{"mac":"aa:bb","time":17410', None),
    (13, '["aa:bb",1741000000]', None),
    (14, '{"mac":null,"time":1}', None),
    (15, '{"time":1}', None),
    (16, '{"mac":12,"time":1}', None),
    (17, '{"mac":"a","time":null}', None),
    (18, '{"mac":"a"}', None),
    (19, '{"mac":"a","time":1.5}', None),
    (20, '{"mac":"a","time":true}', None),
    (21, '{"mac":"a","time":"t1741000000"}', None),
    (22, '{"mac":"a","time":"9223372036854775808"}', None),
    (23, '{"mac":"a","time":99999999999999999999}', None),
    (24, '{"MAC":"a","time":1}', None),
    (25, '{"mac":"a","time":1e3}', None),
    (26, '"just text"', None),
    (27, '{"mac":"a","time":1,"rssi":1,"rssi":2}', ("a", 1)),
    (28, '{"mac":"é\\n","time":"-7","sensor":{"id":1,"id":2}}', ("é\n", -7)),
    (29, '{"mac":"a","mac":"a","time":1}', None),
    (30, '{"mac":"a","time":1,"ti\\u006de":1}', None),
    (31, '{"mac":5,"time":1,"rssi":1,"rssi":2}', None),
    (32, '{"mac":"a","time":1,"rssi":1,"rssi":2},{"rssi":3}', None),
    (33, '{"mac":"a","time":1,"rssi":1,"rssi":2} more', None),
]


def _log(spark):
    return spark.createDataFrame([(i, line) for i, line, _ in LINES], "line_id bigint, line string")


# Mac values made up for the test: quotes, tabs, non-ASCII, a very long one, a null.
ODD_MACS = ['a"b', "tab\there", "ÿÿ:00", "x" * 3000, "", " line\nbreak ", None]


def test_visits_json_lines_round_trip(spark):
    data = [(m, 1000 + i, 1060 + i, 60) for i, m in enumerate(ODD_MACS)] + [("n", None, None, None)]
    v = spark.createDataFrame(data, "mac string, in_time bigint, out_time bigint, stay_time bigint")
    lines = [r.line for r in sinks.visits_json_lines(v).collect()]
    assert all("\n" not in line for line in lines)
    parsed = sorted((tuple(json.loads(line).values()) for line in lines), key=repr)
    assert parsed == sorted(data, key=repr)
    assert all(list(json.loads(line)) == ["mac", "in_time", "out_time", "stay_time"] for line in lines)


def test_summary_json_lines_two_decimals(spark):
    data = [("a", 1000, 1060, 60), ("b", 2000, 2300, 300), ("c", 3000, 4260, 1260), ("d", 3100, 3400, 300)]
    v = spark.createDataFrame(data, "mac string, in_time bigint, out_time bigint, stay_time bigint")
    summary = daily_summary(v)
    (line,) = [r.line for r in sinks.summary_json_lines(summary).collect()]
    assert '"jump_out_rate":0.25' in line and '"deep_in_rate":0.25' in line
    assert list(json.loads(line)) == [
        "time", "jump_out_rate", "deep_in_rate", "avg_stay_time", "new_num", "old_num", "customer_num"
    ]
    (row,) = summary.collect()
    assert tuple(json.loads(line).values()) == tuple(row)
    v2 = spark.createDataFrame([("a", 1000, 1060, 60)] + [(f"x{i}", 1000, 1300, 300) for i in range(9)],
                               "mac string, in_time bigint, out_time bigint, stay_time bigint")
    (line2,) = [r.line for r in sinks.summary_json_lines(daily_summary(v2)).collect()]
    assert '"jump_out_rate":0.10' in line2


def test_json_readers_accept_quoted_numbers(spark, scratch):
    path = scratch / "visits.json"
    path.write_text(
        '{"mac":"a","in_time":"1001","out_time":1061,"stay_time":60,"extra":1}\n'
        '{"mac":"b","in_time":"bad","out_time":1,"stay_time":1}\n'
    )
    got = rows(tables.read_visits(spark, str(path), "json"))
    assert got == [("a", 1001, 1061, 60), ("b", None, 1, 1)]


def test_writers_replace_earlier_output(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "time bigint, num bigint")
    out = str(scratch / "out")
    sinks.write_json_lines(df, out)
    sinks.write_json_lines(df.union(df), out)
    assert spark.read.text(out).count() == 2


def test_json_lines_folder_and_glob(spark, scratch):
    (scratch / "day1.txt").write_text('{"mac":"a","time":1000}\n{"mac":"a","time":"2000"}\n')
    (scratch / "day2.txt").write_text('{"mac":"b","time":5,"rssi":-40}\n{"mac":null,"time":7}\n')
    (scratch / "other.log").write_text('{"mac":"z","time":9}\n')
    got = rows(tables.read_probes(spark, str(scratch / "*.txt"), "json"))
    assert got == [("a", 1000), ("a", 2000), ("b", 5), (None, 7)]


def test_registered_views_answer_sql(spark):
    visits = spark.createDataFrame(
        [("a", 1000, 1060, 60), ("b", 1000, 2260, 1260)], "mac string, in_time bigint, out_time bigint, stay_time bigint"
    )
    tables.register_views(spark, visit=visits)
    assert spark.sql("SELECT count(*) FROM visit WHERE stay_time >= 1200").first()[0] == 1


def test_work_folder_is_the_sessions_checkpoint_folder(spark):
    from shopflow.session import path_exists, work_path, work_root

    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert work_path(spark, "jobs", "x") == f"{root}/jobs/x"
    assert path_exists(spark, root)
    assert not path_exists(spark, f"{root}/no-such-folder")
