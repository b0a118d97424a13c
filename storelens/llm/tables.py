"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.lineage import ensure_checkpoint_dir


def new_folder(spark, purpose: str) -> str:
    """A path below the checkpoint folder that no other run uses."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Unlike a checkpoint, the result has a known size and prunes columns, so
    Spark can choose joins by it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A number for the content of a row, never null: equal rows share it, rows with a null id do not."""
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns),
                      *(F.col(c).isNull() for c in columns))
