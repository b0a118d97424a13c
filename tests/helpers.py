"""Build small stores from rows written in the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from storelens.sources.store import SCHEMAS


def data_root() -> str:
    """The folder that holds the test tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def write_store(spark, root: str, **tables) -> str:
    """Write each ``name=[row tuples]`` as ``root/name.parquet`` with the stored schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def m(x) -> Decimal:
    return Decimal(str(x))


def registry(*rows):
    """Datasets rows from (id, business_id, is_deleted, created_at)."""
    return [(i, b, f"upload {i}", "completed", deleted, ts(created), None, None, None, None)
            for i, b, deleted, created in rows]
