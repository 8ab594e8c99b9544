"""Cut a corpus into contiguous shards whose largest is as small as possible.

Texts are dealt into ordered cells by hash.  A cell is never cut, so equal texts
always share a shard.  The driver holds one size per cell, a fixed number at any
corpus size, searches the smallest shard capacity that works by bisection,
checking each guess greedily, and cuts there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.positions import with_position
from ledgerlight.session import StageTables

CELLS = 1 << 16


def _forward(ends: np.ndarray, shards: int, capacity: int) -> list[int]:
    """The farthest cut after each shard when every shard is filled up to ``capacity``."""
    cuts, start = [], 0
    for _ in range(shards):
        start = int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1
        cuts.append(start)
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each of the shards ends, so that the largest shard is as small as possible.

    Among the cuts that keep this smallest capacity, each one is placed as near
    as possible to an even division of what is left.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    total, last = int(ends[-1]), len(sizes)
    low, high = max(int(np.max(sizes, initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if _forward(ends, shards, middle)[-1] == last:
            high = middle
        else:
            low = middle + 1
    # the earliest cut after which the rest still fits into the shards left
    earliest = [last]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, side="left")))
    cuts, start = [], 0
    for left, first in zip(range(shards, 0, -1), reversed(earliest), strict=True):
        goal = ends[start] + (total - ends[start]) / left
        cut = int(np.searchsorted(ends, goal))
        if cut > start and goal - ends[cut - 1] < ends[min(cut, last)] - goal:
            cut -= 1
        farthest = int(np.searchsorted(ends, ends[start] + low, side="right")) - 1
        start = min(max(cut, first, start), farthest)
        cuts.append(start)
    return cuts


def shard_documents(docs: DataFrame, shards: int, tables: StageTables) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, a null text counts as an empty
    one, and ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cells = F.shiftrightunsigned(F.xxhash64(text), 48).cast("int")
    narrow = tables.keep(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            cells.alias("cell"),
        ),
        "sizes",
    )
    sizes = np.zeros(CELLS, dtype=np.int64)
    for cell, size in narrow.groupBy("cell").agg(F.sum("size")).toLocalIterator():
        sizes[cell] = size
    cuts = F.array(*[F.lit(cut) for cut in minimax_cuts(sizes, shards)[:-1]]).cast("array<int>")
    dealt = narrow.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("cell"))))
    order = [F.col(c) for c in ("shard", "cell", "text_crc32", "doc_id")]
    placed = with_position(dealt, order, tables, "placed")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "shard")
        .withColumn("slot", F.col("position") - F.col("_first"))
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )
