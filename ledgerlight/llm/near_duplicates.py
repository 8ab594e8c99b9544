"""Group documents whose word shingles are nearly the same.

1. Every document becomes a set of hashed shingles and a sketch of it.  The
   sketch throws the shingles into its bins round after round until no bin is
   empty, so every coordinate is filled and the estimate concentrates as well as
   independent hash functions would let it.
2. Documents with the same set are one node.  Nodes whose sketches agree in a
   band of coordinates meet in a bucket.
3. All nodes of a bucket are compared on their full sets.  Large buckets are cut
   into chunks, and each chunk is first compared with one node that leads the bucket.
   Nodes linked to it are connected and need no comparison with each other; only
   chunks of the others meet every chunk.  So a tight group of any size takes linear
   work.  A task returns a forest of the links it confirms, never all pairs.
4. Linked nodes are contracted until no link is left.

A node is named by 64 bits of its set's hash; a billion different documents
share one by chance with a probability of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlight.session import StageTables

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Documents sketched at once, and most shingles among them beyond the first.
_ROWS, _SHINGLES = 512, 1 << 18
#: Most nodes, and shingles beyond the largest set, that a chunk of a bucket is meant to hold.
_CHUNK, _CHUNK_SHINGLES = 512, 1 << 19


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A to Z in lower case.

    A shorter text is one shingle; one without words has none.
    """
    if not isinstance(text, str):
        return np.zeros(0, dtype=np.uint64)
    split = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    run = min(words, len(split))
    if not run:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, split), dtype=np.uint64, count=len(split))
    joined = np.full(len(split) - run + 1, run, dtype=np.uint64)
    for k in range(run):
        joined = _mixed(joined * _ODD + each[k : k + len(joined)])
    return np.unique(joined)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` values for each non-empty set.

    In round i every element falls into one bin with a value between i and i + 1,
    and a bin keeps its least value, so later rounds only fill bins that are still
    empty.  After ``bins`` such rounds, round ``bins + b`` puts all elements into bin b.
    """
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    found = np.full(len(sets) * bins, none, dtype=np.uint64)
    for i in range(2 * bins):
        hashed = _mixed(elements + np.uint64(i + 1) * _ODD)
        into = (hashed >> np.uint64(40)) % np.uint64(bins) if i < bins else np.uint64(i - bins)
        at = owner * bins + into.astype(np.int64)
        empty = found[at] == none
        thrown = np.full(len(found), none, dtype=np.uint64)
        # the round stands above the value, as i + value would
        np.minimum.at(thrown, at[empty], (np.uint64(i) << np.uint64(48)) | (_mixed(hashed[empty]) >> np.uint64(16)))
        found = np.minimum(found, thrown)
        open_rows = (found.reshape(-1, bins) == none).any(axis=1)
        if not open_rows.any():
            break
        left = open_rows[owner]
        elements, owner = elements[left], owner[left]
    return found.reshape(-1, bins)


def band_shape(similarity: float, most_bins: int = 256, missed: float = 1e-4) -> tuple[int, int]:
    """Bands and rows of a sketch so that a pair at this similarity is missed at most so often."""
    shapes = [(ceil(log(missed) / log(1 - similarity**rows)), rows) for rows in range(2, 20)]
    return max((s for s in shapes if s[0] * s[1] <= most_bins), key=lambda s: s[1])


def _batches(frames: Iterator[pd.DataFrame], words: int) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows with their shingle sets, few enough at once that memory stays bounded."""
    for frame in frames:
        start, sets, size = 0, [], 0
        for i, text in enumerate(frame["text"]):
            sets.append(shingles(text, words))
            size += len(sets[-1])
            if len(sets) == _ROWS or size > _SHINGLES or i == len(frame) - 1:
                yield frame.iloc[start : i + 1], sets
                start, sets, size = i + 1, [], 0


def document_sketches(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """``doc_id, node, n_shingles, bands`` of every row; node and bands are null for an empty set."""
    bands, rows = band_shape(similarity)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = np.arange(1, bands + 1, dtype=np.uint64) * _MIX
        for part, sets in _batches(frames, words):
            filled = [s for s in sets if len(s)]
            nodes: list = [None] * len(sets)
            keys: list = [None] * len(sets)
            if filled:
                values = sketches(filled, bands * rows).reshape(len(filled), bands, rows)
                joined = np.tile(salt, (len(filled), 1))
                for k in range(rows):
                    joined = _mixed(joined * _ODD + values[:, :, k])
                named = iter(zip([xxh3_64_intdigest(s.tobytes()) for s in filled], joined.view(np.int64), strict=True))
                for i, s in enumerate(sets):
                    if len(s):
                        name, keys[i] = next(named)
                        nodes[i] = name - (1 << 64) if name >> 63 else name
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(),
                "node": pd.array(nodes, dtype="Int64"),
                "n_shingles": [len(s) for s in sets],
                "bands": pd.Series(keys, dtype=object),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(sketch, f"doc_id {kind}, node long, n_shingles long, bands array<long>")


def confirmed_forest(nodes: np.ndarray, chunks: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links (node, first node of its group) among one or two chunks of a bucket.

    Two nodes are linked if the intersection of their sets is at least
    ``similarity`` times the union.  Nodes of different chunks are compared, or all
    nodes if there is one chunk.  Intersections are sums over slices of a presence matrix.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        present = np.zeros((len(sets), 2048), dtype=np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present @ present.T
    percent = round(100 * similarity)
    whole = common.astype(np.int64)
    linked = 100 * whole >= percent * (sizes[:, None] + sizes[None, :] - whole)
    if len(np.unique(chunks)) > 1:
        linked &= chunks[:, None] != chunks[None, :]
    found, open_nodes = [], np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        reached = np.zeros(len(sets), dtype=bool)
        reached[first] = open_nodes[first]
        edge = reached
        while edge.any():
            edge = linked[edge].any(axis=0) & open_nodes & ~reached
            reached |= edge
        open_nodes &= ~reached
        found += [(int(nodes[i]), int(nodes[first])) for i in np.flatnonzero(reached) if nodes[i] != nodes[first]]
    return found


def linked_to_first(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are linked to the first one, itself included."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    held = np.isin(np.concatenate(sets), sets[0])
    common = np.bincount(np.repeat(np.arange(len(sets)), sizes)[held], minlength=len(sets))
    return 100 * common >= round(100 * similarity) * (sizes[0] + sizes - common)


def _chunks(nodes: Column, shingles: Column) -> Column:
    """Chunks for so many nodes with so many shingles in all."""
    return F.greatest(F.ceil(nodes / _CHUNK), F.ceil(shingles / _CHUNK_SHINGLES)).cast("int")


def _compared_with_leads(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``bucket, node, lead, n_shingles, near`` for the nodes of large buckets: whether each is linked to its bucket's lead."""
    large = members.filter("chunks > 1")
    asked = large.select("bucket", "node", "lead", "n_shingles", F.pmod(F.xxhash64("node"), "chunks").cast("int").alias("chunk"))
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    # the lead comes to every chunk, marked by the size that only it lacks
    leads = large.filter("node = lead").select("bucket", "node", "lead", F.lit(None).cast("long").alias("n_shingles"), every_chunk)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("n_shingles", na_position="first")
        frame["near"] = linked_to_first([np.asarray(s, dtype=np.int64) for s in frame["set"]], similarity)
        return frame.iloc[1:][["bucket", "node", "lead", "n_shingles", "near"]]

    rows = asked.unionByName(leads).join(sets, "node")
    return rows.groupBy("bucket", "chunk").applyInPandas(compare, "bucket long, node long, lead long, n_shingles long, near boolean")


def dealt_chunks(members: DataFrame, compared: DataFrame) -> DataFrame:
    """``bucket, node, chunk, low, high``: the pairs of chunks that are still to be compared, with their nodes.

    A small bucket is one chunk.  In a large one, the nodes apart from the lead fill the first
    chunks, and these meet all chunks; those near it do not meet each other.
    """
    def counted(rows: Column) -> Column:
        return _chunks(F.count_if(rows), F.coalesce(F.sum(F.when(rows, F.col("n_shingles"))), F.lit(0)))

    sides = compared.groupBy("bucket").agg(counted(~F.col("near")).alias("apart"), counted(F.col("near")).alias("together"))
    mark = F.xxhash64("node")
    chunk = F.when(F.col("near"), F.col("apart") + F.pmod(mark, "together")).otherwise(F.pmod(mark, "apart")).cast("int")
    met = F.when(F.col("near"), F.col("apart")).otherwise(F.col("apart") + F.col("together"))
    large = (
        compared.join(sides.filter("apart > 0"), "bucket")
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .select("bucket", "node", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    )
    zero = F.lit(0)
    return large.unionByName(members.filter("chunks = 1").select("bucket", "node", zero.alias("chunk"), zero.alias("low"), zero.alias("high")))


def _confirmed_links(
    docs: DataFrame, sketched: DataFrame, classes: DataFrame, words: int, similarity: float, tables: StageTables
) -> DataFrame:
    """``a, b``: links that connect exactly the nodes that confirmed links connect."""
    named = classes.select("node", F.col("doc_id").alias("_id"))
    one_each = sketched.join(named.withColumnRenamed("node", "_node"), (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    entries = tables.keep(one_each.select("node", "n_shingles", F.explode("bands").alias("bucket")).distinct(), "entries")
    mark = F.xxhash64("node")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("nodes"), F.sum("n_shingles").alias("shingles"), F.bit_xor(mark).alias("members"), F.min("node").alias("least"))
        .filter("nodes > 1")
        .groupBy("nodes", "shingles", "members", "least")  # bands that bring the same nodes together count once
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.col("least").alias("lead"), _chunks(F.col("nodes"), F.col("shingles")).alias("chunks"))
    )
    members = tables.keep(entries.join(buckets, "bucket"), "members")
    wanted = members.select("node").distinct().join(named, "node").select("_id", F.col("node").alias("_node"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))

    def recomputed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _batches(frames, words):
            names = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
            made = pd.DataFrame({"node": part["_node"].to_numpy(), "set": [s.view(np.int64) for s in sets]})
            yield made[made["node"].to_numpy() == names]

    sets = tables.keep(texts.select("text", "_node").mapInPandas(recomputed, "node long, set array<long>").dropDuplicates(["node"]), "sets")
    compared = tables.keep(_compared_with_leads(members, sets, similarity), "compared")

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node")
        full = [np.asarray(s, dtype=np.int64) for s in frame["set"]]
        return pd.DataFrame(confirmed_forest(frame["node"].to_numpy(), frame["chunk"].to_numpy(), full, similarity), columns=["a", "b"])

    found = dealt_chunks(members, compared).join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(confirm, "a long, b long")
    led = compared.filter("near AND node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    return tables.keep(found.union(led).distinct(), "links")


def connected(links: DataFrame, tables: StageTables) -> DataFrame:
    """``node, group`` for every node of the links ``a, b``; connected nodes share a group.

    Every node moves to its least neighbour's least neighbour, links follow, and
    those within a group vanish, until none is left.
    """
    groups = tables.keep(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node")), "groups0")
    links, step = links.select("a", "b"), 0
    while not links.isEmpty():
        step += 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        near = tables.keep(least.select("node", F.least("node", "least").alias("to")), f"near{step}")
        next_near = near.select(F.col("node").alias("to"), F.col("to").alias("beyond"))
        moves = tables.keep(near.join(next_near, "to").select("node", F.col("beyond").alias("to")), f"moves{step}")
        for column in ("a", "b"):
            links = links.join(moves.withColumnRenamed("node", column), column).drop(column).withColumnRenamed("to", column)
        links = tables.keep(links.select("a", "b").filter("a != b").distinct(), f"links{step}")
        moved = groups.join(moves.withColumnRenamed("node", "group"), "group", "left")
        groups = tables.keep(moved.select("node", F.coalesce("to", "group").alias("group")), f"groups{step}")
        tables.drop(f"near{step}", f"moves{step}", f"groups{step - 1}")
    return groups


def group_near_duplicates(docs: DataFrame, tables: StageTables, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the least doc_id that links reach, and ``kept`` marks the
    document that bears it.  Documents without words are linked with nothing.  Rows
    that share a doc_id are one document: they stay or go together.
    """
    sketched = tables.keep(document_sketches(docs, words, similarity), "sketched")
    classes = tables.keep(sketched.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "classes")
    groups = connected(_confirmed_links(docs, sketched, classes, words, similarity, tables), tables)
    tables.drop("entries", "members", "sets", "compared")
    grouped = classes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = tables.keep(grouped.join(least, "group").select("node", "component_id"), "named")
    return (
        sketched.select("doc_id", "node", "n_shingles")
        .join(named, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
