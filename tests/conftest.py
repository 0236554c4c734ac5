"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` copy with NULLs and repeated rows).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from martforge.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-tests-")
    session = build_session(
        app="martforge-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="martforge-out-")


_DUCK = {}


def duck(root: str):
    """A DuckDB connection with every table of ``root`` as a view."""
    if root not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for file in sorted(os.listdir(root)):
            if file.endswith(".parquet"):
                con.execute(
                    f"CREATE VIEW {file[:-len('.parquet')]} AS SELECT * FROM read_parquet('{os.path.join(root, file)}')"
                )
        _DUCK[root] = con
    return _DUCK[root]


def normalize(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Bag equality of row lists; numbers equal within a tight tolerance."""
    a = sorted((tuple(normalize(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(normalize(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"row widths differ: {x} / {y}"
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
