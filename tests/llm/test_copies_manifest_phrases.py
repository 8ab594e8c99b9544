"""Exact copies, the Merkle manifest and collocations against brute force.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledgerlight.llm import exact_duplicates, manifest, phrases, queries
from ledgerlight.session import StageTables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, kept string"


def documents(spark, rows):
    """Rows (doc_id, text, lang, source) with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, len(row[1] or ""), "own", "own") for row in rows], SCHEMA).repartition(5)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---- exact copies ---------------------------------------------------------------------------

COPIES = [
    (7, "one  two\n", None, "a"), (3, "one two ", None, "b"), (5, "\tone two", None, "a"), (9, None, None, "a"), (8, "", None, None),
    (1, " \n ", None, "a"), (2, " ", None, "a"), (4, "One two ", None, "a"), (6, "one two ", None, "a"), (10, "x" * 200_000, None, "a"),
    (11, "x" * 200_000, None, "a"), (12, "x" * 199_999, None, "a"), (12, "x" * 199_999, None, "a"), (None, "lone", None, "a"), (None, "one two ", None, "a"),
]


def equal_texts(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, sha256(text)) for i in ids]
    return sorted(expected, key=str)


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, F.length, lambda text: F.lit(0)])
def test_copies_are_found_even_where_digests_clash(spark, digest):
    rows = COPIES + [(100 + i, "very common", None, "a") for i in range(500)]
    found = exact_duplicates.mark_copies(documents(spark, rows), digest).collect()
    assert sorted(map(tuple, found), key=str) == equal_texts(rows)


# ---- manifest -------------------------------------------------------------------------------

def record(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def folded_tree(nodes):
    """The root over the nodes and, for each node, the digests beside its path."""
    beside, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    beside[i] += [nodes[j] for j in run if j != k]
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [sha256("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


def test_every_proof_equals_the_one_of_a_plain_tree(spark, tmp_path):
    # trees of 1, 16, 17 and 4097 leaves: one level below, at and above a full group and a full block
    sizes = {None: 17, "": 1, "b": 4097, "z": 2, "é": 16}
    rows = [(i, f"Text {i}" if i % 7 else None, "en", source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.verify_manifest(spark, str(tmp_path)).collect()}
    trees = {}
    for source in sizes:
        own = [r for r in rows if r[3] == source]
        trees[source] = [r[0] for r in own], *folded_tree([record(i, s, lang, len(t or ""), t) for i, t, lang, s in own])
    root, above = folded_tree([trees[s][1] for s in sizes])
    for (ids, subroot, beside), rest in zip(trees.values(), above, strict=True):
        for doc_id, near in zip(ids, beside, strict=True):
            row = found.pop(doc_id)
            assert (row["subroot"], row["root"], row["proof_sha256"]) == (subroot, root, sha256("".join(near + rest)))
            altered = doc_id % 7 and crc32(str(doc_id).encode()) % 5 == 0
            assert row["verified"] == (not altered) == (row["folded_root"] == root)
    assert not found


def test_only_altered_records_fail(spark):
    rows = [(i % 30, f"Text {i}", None, None if i % 3 else "s") for i in range(60)] + [(None, "No id", None, "s")]
    docs = documents(spark, rows)
    digest = manifest.record_digest(F.col("text"))
    wrong = F.when(F.col("text") == "Text 12", F.lit("0")).otherwise(digest)
    leaves = docs.select("source", F.col("doc_id").alias("id"), digest.alias("digest"), F.struct("text", wrong.alias("now")).alias("item"))
    proofs = manifest.with_proofs(leaves, StageTables(spark, "test"))
    failed = proofs.filter(manifest.folded(F.col("now"), F.col("path")) != F.col("root"))
    assert proofs.count() == 61 and [r["text"] for r in failed.collect()] == ["Text 12"]
    assert manifest.with_proofs(leaves.limit(0), StageTables(spark, "test")).count() == 0


# ---- collocations ---------------------------------------------------------------------------

def collocations(rows, least, share, top):
    """All phrases of up to four words, counted and scored one by one."""
    counts, total, found = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= share * often[p[i:j]]}
        ranked = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most_units", [1 << 20, 9, 1])
def test_collocations_equal_a_plain_count_whatever_fits_in_the_tables(spark, most_units):
    rng = random.Random(4)
    common = "New York City Hall ist a b \x1fodd\x1f of the the the é É".split(" ")
    rows = [(i, " ".join(rng.choice(common) + rng.choice(["", "", "", ",", "\n", "\t"]) for _ in range(60)), rng.choice(["en", "de", None]), None) for i in range(90)]
    rows += [(90, None, "en", None), (91, " ., \n", "fr", None), (92, "rare words", "es", None), (93, "new york " * 5000, "en", None)]
    found = phrases.mine_collocations(documents(spark, rows), StageTables(spark, "test"), top=40, most_units=most_units)
    assert sorted(map(tuple, found.collect())) == collocations(rows, 30, 80, 40)


def test_no_documents_have_no_collocations(spark):
    assert phrases.mine_collocations(documents(spark, COPIES).limit(0), StageTables(spark, "test")).count() == 0
