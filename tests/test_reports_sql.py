"""Every report that has expected-result SQL beside its operator, compared row for
row with DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from arenalake.plans import reports
from tests.compare import diff_rows, duckdb_rows

SQL_DIR = Path(reports.__file__).parent.parent / "operators"
TABLES = ["lib_server_lobby", "lib_server_game", "log_meta", "buffer_meta", "etl_meta", "checkpoints", "raw_files"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(reports, f"{p.stem}_report"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_root, scale, name):
    d = f"{data_root}/{scale}"
    df = getattr(reports, f"{name}_report")(spark, d)
    cols, rows = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), d, TABLES)
    assert df.columns == cols
    assert diff_rows(df.collect(), rows) == ""


def test_odd_tables(spark, data_root):
    d = f"{data_root}/odd"
    for name in NAMES:
        df = getattr(reports, f"{name}_report")(spark, d)
        cols, rows = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), d, TABLES)
        assert diff_rows(df.collect(), rows) == "", name
