"""Nearest neighbours by inner product through multi-index hashing.

A rotation learned on a sample (iterative quantisation) turns each vector into a
binary code.  Every byte of the code has an index of its own.  If two codes
differ in at most r bits, at least one of their m bytes differs in at most r / m
bits, so looking up near bytes in each index finds every code within r bits.
Those are ranked by their exact inner products.  The codes have several bits for
each dimension of a short vector, because the longer a code, the fewer distant
vectors lie within the radius that holds the near ones.

Vectors are dealt into blocks of bounded size; each block is indexed whole and
answers each block of queries, and the answers are merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
#: Least number of bits in a code.
CODE_BITS = 256
_BITS = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], dtype=np.uint8)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class HashModel:
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1)


def _apart(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """In how many bits each code differs from ``code``; ``codes`` has a column of whole words for each."""
    return np.bitwise_count(codes ^ code.view(np.uint64)[:, None]).sum(axis=0, dtype=np.int32)


def learn_hashing(vectors: np.ndarray, k: int = 20, recall: float = 0.97, rounds: int = 10) -> HashModel:
    """Learn the rotation, and the radius that holds this share of the sample's true neighbours.

    The whole table is denser than the sample, so its neighbours are nearer.
    """
    width = vectors.shape[1]
    bits = -(-max(width, CODE_BITS) // 64) * 64
    random = np.random.default_rng(7)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lift, _ = np.linalg.qr(random.normal(size=(bits, bits)))
    lift = lift[:width]  # spreads the dimensions over whole bytes
    turned, rotation = units @ lift, np.eye(bits)
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
        rotation = (left @ right).T
    model = HashModel(lift @ rotation, bits)
    codes = model.codes(vectors)
    words = codes.view(np.uint64).T
    far = []
    for i in range(0, len(vectors), max(1, len(vectors) // 400)):
        near = vectors @ vectors[i]
        near[i] = -np.inf
        best = np.argsort(-near)[: min(k, len(vectors) - 1)]
        far.append(_apart(words[:, best], codes[i]))
    radius = int(np.quantile(np.concatenate(far), recall)) if len(vectors) > 1 else bits
    return HashModel(model.rotation, radius)


class Index:
    """All bytes of a block's codes, each with the rows near every possible byte."""

    def __init__(self, model: HashModel, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.model, self.ids, self.vectors = model, ids[order], vectors[order]
        self.codes = model.codes(self.vectors)
        self._words = np.ascontiguousarray(self.codes.view(np.uint64).T)
        self._near: dict[int, np.ndarray] = {}

    def _tables(self, bits: int) -> np.ndarray:
        """For each byte of the codes and each value: one bit for each row, set where the row's byte is that near."""
        if bits not in self._near:
            near = _BITS <= bits
            tables = np.zeros((self.codes.shape[1], 256, -(-len(self.ids) // 64) * 8), dtype=np.uint8)
            for table, column in zip(tables, self.codes.T, strict=True):
                table[:, : -(-len(self.ids) // 8)] = np.packbits(near[:, column], axis=1)
            self._near[bits] = tables.view(np.uint64)
        return self._near[bits]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.bitwise_or.reduce(self._tables(radius // len(code))[np.arange(len(code)), code])
        rows = np.flatnonzero(np.unpackbits(found.view(np.uint8), count=len(self.ids)))
        return rows[_apart(self._words[:, rows], code) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows within the radius, which grows until it holds ``k``."""
        radius, bits = self.model.radius, 8 * len(code)
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k or radius >= bits:
                break
            radius = min(radius + bits // 16, bits)
        scores = (self.vectors[rows] * query).sum(axis=1)  # sums each row alike, so equal vectors tie
        if len(rows) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, sample: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of each query, by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``.  A row is no neighbour of its own
    id; ties go to the smaller id.  Rows that repeat both values count once.  Rows
    without an id or a usable vector take no part, nor do vectors of another length
    than the sample's most common one.  The model is fitted on at most ``sample`` rows,
    drawn by a hash; no more than about twice as many leave their partitions for it.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    valid = valid.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
    total, asked = valid.agg(F.count("*"), F.count_if(is_query)).first()
    place = F.xxhash64("vec_id", "embedding")
    some = valid.filter(F.pmod(F.xxhash64(place), F.lit(max(total, 1))) < 2 * sample)
    drawn = some.orderBy(place, "vec_id").limit(sample).select("embedding").collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = pd.Series([len(r[0]) for r in drawn])
    width = int(lengths.mode()[0])
    model = spark.sparkContext.broadcast(learn_hashing(np.array([r[0] for r in drawn if len(r[0]) == width]), k))
    valid = valid.filter(F.size("embedding") == width)
    blocks, query_blocks = -(-total // BLOCK), max(1, -(-asked // BLOCK))

    def spread(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.withColumn(own, F.pmod(place, F.lit(own_blocks)).cast("int")).withColumn(other, every)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(queries) and len(rows):
            index = Index(model.value, rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()))
            asked = np.stack(queries["embedding"].to_numpy())
            for query_id, query, code in zip(queries["vec_id"], asked, model.value.codes(asked), strict=True):
                ids, scores = index.nearest(query_id, query, code, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    questions = spread(valid.filter(is_query), "query_block", query_blocks, "block", blocks)
    answers = (
        questions.groupBy("block", "query_block")
        .cogroup(spread(valid, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
