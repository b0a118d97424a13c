"""Eigenvalues and eigenvectors of a large symmetric matrix, in blocks of columns.

The matrix is cut into blocks of columns, each small enough for one task. In turn, every two blocks
meet in a task that rotates their columns until they are at right angles. Once that holds
for all pairs, the length of a column is an eigenvalue; the same rotations, applied to
the unit matrix, give its eigenvector. Few columns make one pair, which is done in one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.lineage import stored

BLOCK_BYTES = 32 << 20      # of one block with its part of the eigenvectors
BLOCK_COLUMNS = 256
RIGHT_ANGLE = 1e-8          # cosine that counts as one
MAX_SWEEPS = 30

_BLOCKS = "block int, data binary, cosine double"  # the widest cosine that the block met in a sweep


def _partner(count: int, turn: int):
    """The block that each one meets in a turn; after all turns each has met every other once."""
    turns = count - 1 + count % 2
    other = F.pmod(F.lit(turn) - F.col("block"), F.lit(turns))
    if count % 2:
        return other  # one block meets itself
    last = F.lit(turn * (turns + 1) // 2 % turns)
    return F.when(F.col("block") == count - 1, last).when(other == F.col("block"), count - 1).otherwise(other)


def _rotated(size: int, first: bool):
    def rotate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        parts = [np.frombuffer(data).reshape(2 * size, -1) for data in rows["data"]]
        both = np.hstack(parts)
        columns = both[:size]
        length = np.linalg.norm(columns, axis=0)
        real = length > 1e-12 * length.max(initial=0)
        angles = np.abs((columns[:, real] / length[real]).T @ (columns[:, real] / length[real]))
        np.fill_diagonal(angles, 0)
        both = both @ np.linalg.svd(columns, full_matrices=False)[2].T
        cut = parts[0].shape[1]
        return pd.DataFrame({"block": rows["block"], "cosine": angles.max(initial=0 if first else rows["cosine"].max()),
                             "data": [p.tobytes() for p in (both[:, :cut], both[:, cut:])[:len(parts)]]})
    return rotate


def eigen_blocks(entries: DataFrame, means: np.ndarray, rows: int) -> DataFrame:
    """Blocks of eigenvalues and eigenvectors of a centred Gram matrix, see :func:`eigen_columns`.

    ``entries`` (``i``, ``j``, ``g`` with ``i <= j``) holds the products of the columns of a table
    with ``rows`` rows, zeros left out, and ``means`` the mean of each column.
    """
    size = len(means)
    width = max(1, min(BLOCK_COLUMNS, BLOCK_BYTES // (16 * size)))
    count = -(-size // width)

    def build(cells: pd.DataFrame) -> pd.DataFrame:
        block = int(cells["j"].iloc[0]) // width
        columns = np.arange(block * width, min(size, (block + 1) * width))
        data = np.zeros((2 * size, len(columns)))
        data[:size] = -rows * np.outer(means, means[columns])
        data[cells["i"], cells["j"] - columns[0]] += cells["g"]
        data[size + columns, columns - columns[0]] = 1
        return pd.DataFrame({"block": [block], "data": [data.tobytes()], "cosine": [1.0]})

    entries = entries.select("i", "j", "g").union(entries.where("i < j").select("j", "i", "g"))
    blocks = entries.groupBy(F.floor(F.col("j") / width)).applyInPandas(build, _BLOCKS)
    for _ in range(MAX_SWEEPS):
        for turn in range(count - 1 + count % 2):
            pair = F.least("block", _partner(count, turn))
            blocks = blocks.groupBy(pair.alias("pair")).applyInPandas(_rotated(size, turn == 0), _BLOCKS)
        blocks = stored(blocks)
        if count <= 2 or blocks.agg(F.max("cosine")).first()[0] < RIGHT_ANGLE:
            break
    return blocks


def eigen_columns(data: bytes, size: int) -> Iterator[tuple[float, np.ndarray]]:
    """(eigenvalue, eigenvector) of each column of a block."""
    both = np.frombuffer(data).reshape(2 * size, -1)
    yield from zip(np.linalg.norm(both[:size], axis=0).tolist(), both[size:].T)
