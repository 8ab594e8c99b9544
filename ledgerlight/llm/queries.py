"""The corpus operators applied to the tables of a data folder, with production parameters.

Each job takes ``(spark, data_dir)``, reads its whole table and returns one row
per document, conversation or query with figures and digests that tell what the
operator did.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import (
    byte_pairs,
    exact_duplicates,
    language,
    manifest,
    mixing,
    near_duplicates,
    neighbours,
    phrases,
    quality_rules,
    secrets,
    sharding,
    toxicity,
)
from ledgerlight.llm.text import read_table
from ledgerlight.session import StageTables

#: Weights that the sources of a mix take in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 8


def _bucket(buckets: int) -> Column:
    """A fold from 0 to ``buckets - 1`` that depends on the document's id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(buckets))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    tables = StageTables(spark, "mix")
    sized = tables.keep(mixing.sized_documents(read_table(spark, data_dir, "documents")), "sized")
    planned = mixing.with_plan(sized, mixing.mixing_plan(sized, SOURCE_WEIGHTS, tables))
    taken = F.col("size") * mixing.copies(F.col("seed"), F.col("mark"))
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of each document, with shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS, StageTables(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_bucket(4) == 2, F.lit(False))
    model = language.learn_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of each document, and whether it is kept."""
    found = quality_rules.assess_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.drop("text")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in each document."""
    return secrets.scan_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_bucket(3) == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_documents(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of what they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.encoding_digests(docs, vocabulary_path()).drop("text")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, StageTables(spark, "near"), words=3, similarity=0.85)


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proof of each document in the table's manifest, and whether it holds after some texts were altered.

    In a fifth of the documents the capital letters A to Z are made small before the
    check; a manifest must notice each one that had any.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(_bucket(5) == 0, manifest.record_digest(*map(F.col, fields), F.translate("text", capitals, capitals.lower())))
    leaves = docs.select(
        "source",
        F.col("doc_id").alias("id"),
        manifest.record_digest(*map(F.col, fields), F.col("text")).alias("digest"),
        F.struct("doc_id", altered.alias("altered")).alias("item"),
    )
    proofs = manifest.with_proofs(leaves, StageTables(spark, "manifest"))
    found = proofs.select(
        "doc_id", "leaf", "subroot", "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of the documents with equal texts."""
    return exact_duplicates.mark_copies(read_table(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.mine_collocations(read_table(spark, data_dir, "documents"), StageTables(spark, "phrases"))
