"""Cutting lineage for iterative jobs.

Iterative algorithms (level-wise itemset mining, repeated joins) grow their
logical plan with every step. :func:`cut` materialises a DataFrame with
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``,
so later steps start from files rather than from the whole history, and a lost
executor never forces a recomputation from the beginning.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, applying ``spark.checkpoint.dir``.

    Only a local-mode session without any setting gets a private temporary
    folder; on a cluster the shared folder must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame over it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    For tables that several queries read: unlike a checkpoint, each query reads
    only its columns and rows.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
