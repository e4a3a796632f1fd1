"""Each report against SQL stating its result, run by DuckDB over the same tables.

The SQL states each result by another method (a generated bucket grid with a
range join, a recursive walk over sightings, correlated counts), so agreement
checks the Spark plans rather than restating them.
"""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from shopflow.plans import reports

SQL_DIR = Path(reports.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ("probes", "probe_log", "visits", "footfall")
FOLDERS = ("sf0.001", "odd")


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _sorted(rows):
    return sorted((_norm(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    import duckdb

    cons = {}
    for folder in FOLDERS:
        path = data_dir / folder
        if not path.exists():
            continue
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path / (t + '.parquet')}')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_result_sql(spark, data_dir, duck, name, folder):
    if folder not in duck:
        pytest.skip(f"no {folder} tables")
    df = getattr(reports, name)(spark, str(data_dir / folder))
    rel = duck[folder].sql((SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == rel.columns
    assert _sorted(tuple(r) for r in df.collect()) == _sorted(rel.fetchall())
