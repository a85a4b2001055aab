"""Each query with a SQL equivalent returns what DuckDB computes from the same tables."""

from pathlib import Path

import pytest

from compare import diff, duck_result
from tickforge.plans import analytics, batch

SQL_DIR = Path(__file__).resolve().parents[1] / "tickforge" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _query(name):
    return getattr(batch, name, None) or getattr(analytics, name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_equivalent(spark, data_root, name, which):
    data_dir = f"{data_root}/{which}"
    df = _query(name)(spark, data_dir)
    cols = df.columns
    got = [r.asDict() for r in df.collect()]
    want = duck_result(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert diff(got, want, cols) is None, diff(got, want, cols)
