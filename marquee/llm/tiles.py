"""Comparing the rows of a group with each other when groups can be large.

A group is cut into blocks of bounded size, and every pair of blocks is a
tile of its own, so no task holds more than two blocks of any group and
each pair of rows still meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that name a tile within its group, and the row's own block.
TILE = ["tile_low", "tile_high"]


def cut_into_tiles(rows: DataFrame, key: str, group_rows: Column, block_rows: int) -> DataFrame:
    """Repeats each row once for every block of its group; adds ``TILE`` and ``block``."""
    blocks = F.ceil(group_rows / block_rows).cast("int")
    own = F.pmod(F.xxhash64(key), blocks).cast("int")
    return (
        rows.withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"tile_low": F.least("block", "other"), "tile_high": F.greatest("block", "other")})
        .drop("other")
    )


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Joins and cuts the batches of a sorted partition so that no group is torn."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        k = frame[keys].to_numpy()
        last = np.flatnonzero((k != k[-1]).any(axis=1))
        cut = int(last[-1]) + 1 if last.size else 0
        if cut or (held and (held[-1][keys].to_numpy()[-1] != k[0]).any()):
            yield pd.concat([*held, frame[:cut]], ignore_index=True)
            held = []
        held.append(frame[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def meeting_pairs(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (earlier, later) of rows that meet in a tile, a bounded number at a time.

    Rows of one block meet only in that block's own tile.
    """
    k = frame[keys].to_numpy()
    group = np.concatenate([[0], np.cumsum((k[1:] != k[:-1]).any(axis=1))])
    block, alone = frame["block"].to_numpy(), (frame["tile_low"] == frame["tile_high"]).to_numpy()
    left, step = np.arange(len(frame)), 1
    while True:
        left = left[left + step < len(frame)]
        left = left[group[left] == group[left + step]]
        if not left.size:
            return
        meets = alone[left] | (block[left] != block[left + step])
        yield left[meets], left[meets] + step
        step += 1
