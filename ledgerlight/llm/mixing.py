"""Mix the sources of a corpus to target weights.

Tokens are summed per source, a target is set for each source, and a document
is then taken ``floor(rate)`` times plus once more with a probability equal to
the fraction, where ``rate`` is its source's target over the source's size.
The draw hashes the document with a seed, so reruns agree and no source meets in
one task.  A source with few or very uneven documents can stray far from its
target in one draw, so each source uses the best of a fixed number of seeds.

Only DataFrame expressions run.  What the driver reads are single rows of sums.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.positions import with_position
from ledgerlight.llm.text import hashed_uniform, word_count
from ledgerlight.session import StageTables

#: Seeds that each source tries.
SEEDS = 32


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, mark``: size in words (null text: 0), and a hash of id and text that seeds the draws."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_mark().alias("mark"))


def document_mark() -> Column:
    return F.xxhash64("doc_id", "text")


def source_sizes(sized: DataFrame, tables: StageTables) -> DataFrame:
    """One row per source (null is a source too) with the sum of its sizes."""
    return tables.keep(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...], tables: StageTables) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = with_position(sources, [F.col("source").asc_nulls_last()], tables, "ordered_sources")
    return placed.withColumn("weight", F.get(cycle, (F.col("position") % len(weights)).cast("int"))).drop("position")


def source_targets(weighted: DataFrame, share: float = 1.0, most_repeats: float = 3.0) -> DataFrame:
    """``weighted`` with ``target``: the words to take from each source.

    All targets add up to ``share`` of all words.  They are proportional to the
    weights, but none exceeds ``most_repeats`` times its source's size; the
    excess goes to the other sources by weight until none is above.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    whole = weighted.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    budget = (whole["size"] or 0) * share
    per_weight, settled = (budget / whole["weight"] if whole["weight"] else 0.0), -1
    for _ in count():
        full = most <= F.lit(per_weight) * F.col("weight")
        now = weighted.agg(
            F.count_if(full).alias("full"),
            F.sum(F.when(full, most)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if now["full"] == settled or not now["weight"]:
            break
        per_weight, settled = (budget - (now["taken"] or 0.0)) / now["weight"], now["full"]
    return weighted.withColumn("target", F.least(most, F.lit(per_weight) * F.col("weight")))


def copies(seed: Column | int, mark: Column) -> Column:
    """How often a document is taken, by ``target`` and ``source_size``; 0 where its source has no words."""
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    return (F.floor(rate) + F.when(hashed_uniform(seed, mark) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the plan of their source; a column that the plan has too is replaced."""
    named = plan.withColumnRenamed("source", "_source")
    kept = docs.drop(*[c for c in named.columns if c in docs.columns])
    return kept.join(named, kept["source"].eqNullSafe(named["_source"]), "left").drop("_source")


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], tables: StageTables) -> DataFrame:
    """``source, source_size, target, seed`` of every source."""
    targets = source_targets(cycled_weights(source_sizes(sized, tables), weights, tables))
    targets = tables.keep(targets.select("source", "source_size", "target"), "targets")
    taken = [F.sum(F.col("size") * copies(seed, F.col("mark"))) for seed in range(SEEDS)]
    tried = with_plan(sized, targets).groupBy("source").agg(F.array(*taken).alias("taken"), F.first("target").alias("goal"))
    missed = F.transform("taken", lambda words, seed: F.struct(F.abs(words - F.col("goal")).alias("by"), seed.alias("seed")))
    return tables.keep(with_plan(targets, tried.select("source", F.array_min(missed)["seed"].alias("seed"))), "plan")


def mix_documents(docs: DataFrame, weights: tuple[float, ...], tables: StageTables) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as it is taken.

    An empty table stays empty; a document without words is drawn like any other.
    """
    plan = mixing_plan(tables.keep(sized_documents(docs), "sized"), weights, tables)
    taken = with_plan(docs.select(F.struct("*").alias("_row"), "source", document_mark().alias("mark")), plan)
    repeated = taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies(F.col("seed"), F.col("mark")))))
    return repeated.select("_row.*")
