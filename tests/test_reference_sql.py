"""Each job with reference SQL returns exactly what the SQL computes, on sample and odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import rows_of, sql_rows
from tidemark.plans import archive, consume, journal, positions, streams

SQL_DIR = Path(__file__).resolve().parent.parent / "tidemark" / "plans" / "sql"
MODULES = [archive, consume, journal, positions, streams]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, name, dataset):
    tables_dir = request.getfixturevalue(dataset)
    df = job(name)(spark, tables_dir)
    got = rows_of(df)
    want = sql_rows(tables_dir, (SQL_DIR / f"{name}.sql").read_text(), df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
