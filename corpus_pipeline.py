"""Prepare a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  It works on
everything that the stage before it kept, as a written table, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import byte_pairs, mixing, near_duplicates, quality_rules, secrets
from ledgerlight.llm.queries import SOURCE_WEIGHTS, vocabulary_path
from ledgerlight.llm.text import read_table
from ledgerlight.session import StageTables


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failed lines, and the documents that the quality rules reject."""
    return quality_rules.clean_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word runs.

    Rows that repeat both doc_id and text stay once; rows without a doc_id are told apart by their text.
    """
    # 62 bits of the text's hash, above all usual ids: a copy with an id of its own is preferred
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("_name", F.coalesce("doc_id", by_text))
    texts = named.select(F.col("_name").alias("doc_id"), "text")
    groups = near_duplicates.group_near_duplicates(texts, StageTables(spark, "near"), words=5, similarity=0.8)
    kept = groups.filter("kept").select(F.col("doc_id").alias("_kept"))
    found = named.join(kept, F.col("_name") == F.col("_kept"), "leftsemi")
    return found.dropDuplicates(["_name", "text"]).drop("_name")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets inside the texts."""
    return secrets.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, StageTables(spark, "mix"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into token ids."""
    encoded = byte_pairs.encode_documents(docs.select("doc_id", "source", "text"), vocabulary_path())
    return encoded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded corpus."""
    tables = StageTables(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
