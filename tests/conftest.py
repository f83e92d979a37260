"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "applicants", "test_applicants", "score_uploads", "inference_log", "experiments", "runs", "run_metrics",
    "model_registry", "model_state", "model_weights",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="riskloom-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("riskloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", ckpt)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def run_sql(tables_dir: str, text: str) -> tuple[list[str], list[tuple]]:
    cur = duck(tables_dir).execute(text)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_frames_match(spark_df, expected: tuple[list[str], list[tuple]], rel: float = 1e-6, abs_tol: float = 1e-9,
                        sort: bool = True):
    """Same columns in order, same row count, equal values after sorting (floats within tolerance)."""
    got_cols = list(spark_df.columns)
    want_cols, want_rows = expected
    assert got_cols == list(want_cols), (got_cols, list(want_cols))
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    want = [tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in want]
    assert len(got) == len(want), (len(got), len(want))
    if sort:
        got.sort(key=_key)
        want.sort(key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for j, (a, b) in enumerate(zip(g, w)):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                a, b = float(a), float(b)
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or a == "NaN" or b == "NaN":
                    assert a == b, (i, got_cols[j], a, b)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol) or (
                        math.isinf(float(a)) and float(a) == float(b)), (i, got_cols[j], a, b)
            else:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                    assert a == b, (i, got_cols[j], a, b)
                else:
                    assert a == b, (i, got_cols[j], a, b)
