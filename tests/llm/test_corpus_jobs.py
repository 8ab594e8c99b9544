"""The corpus jobs on a small data folder: folds, digests, columns and odd rows against plain counts.

All texts, labels and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import pytest

import corpus_pipeline
from ledgerlight.llm import byte_pairs, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LANGUAGES = {"xx": "klop brum snark wibble drossel", "yy": "ñau ñeo çiça louñ ñandu", "zz": "жук мир дом лес сад"}
ODD = [None, "", " \n\t", "12 34!", "lone", "é" * 30_000, "a b c d e f g h i " * 9, "#$% | <> &*\n#$% | <> &*\n\n\n"]


def fold(doc_id, buckets):
    return crc32(str(doc_id).encode()) % buckets


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def made_up_texts():
    rng = random.Random(21)
    texts = []
    for i in range(240):
        words = rng.choices(LANGUAGES[list(LANGUAGES)[i % 3]].split(), k=rng.randrange(8, 60))
        words = [f"{w}{rng.randrange(50)}" if rng.random() < 0.5 else w for w in words]
        texts.append(" ".join(words + ["vexnar"] * (i % 4 == 0)) + ".")
    copy = texts[5] + " password: hunter2hunter2 AKIA" + "Q7" * 8
    return [*texts, *ODD, texts[5], texts[5], copy, "Token='abcdefghijkl' " + "0a1b" * 5 + " secret=short"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """A data folder with the tables that the jobs read."""
    path = str(tmp_path_factory.mktemp("corpus"))
    names = [*LANGUAGES]
    docs = [(i, t, names[i % 3] if i < 240 else None, [None, "a", "b", "b"][i % 4], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(6).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i < 240 and i % 4 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df, texts):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    return {r["doc_id"]: r for r in rows}


def test_sizes_and_source_sizes_of_the_mix(spark, folder, texts):
    found = by_id(queries.mix_sources(spark, folder), texts)
    again = by_id(queries.mix_sources(spark, folder), texts)
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    sources = Counter()
    for i, r in found.items():
        sources[r["source"]] += sizes[i]
    assert all(r["size"] == sizes[i] and r["source_size"] == sources[r["source"]] for i, r in found.items())
    assert all(r["taken"] <= 3 * r["size"] and r["taken"] == again[i]["taken"] for i, r in found.items())
    targets = {r["source"]: r["target"] for r in found.values()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_shards_report_bytes_and_checksums(spark, folder, texts):
    found = by_id(queries.shard_documents(spark, folder), texts)
    for i, text in texts.items():
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"], found[i]["law"]) == (len(data) + 1, crc32(data), "bytes")
    slots = defaultdict(list)
    for r in found.values():
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_held_out_languages_are_recognised(spark, folder, texts):
    found = by_id(queries.identify_languages(spark, folder), texts)
    names = [*LANGUAGES]
    for i, r in found.items():
        assert r["held_out"] == (fold(i, 4) == 2) and 0 <= r["score"] <= 1
        if i < 240:
            assert r["lang_pred"] == names[i % 3]
        elif not any(map(str.isalpha, texts[i] or "")):
            assert r["lang_pred"] == "und"


def test_quality_figures_equal_plain_counts(spark, folder, texts):
    found = by_id(queries.assess_quality(spark, folder), texts)
    for i, text in texts.items():
        text, r = text or "", found[i]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        again = len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)})
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert r["base_failed"] == (len(words) < 20 or 100 * again > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_secrets_equal_plain_patterns(spark, folder, texts):
    patterns = {
        "assign": re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
        "access": re.compile(r"AKIA[A-Z0-9]+"),
        "hex": re.compile(r"[0-9a-f]+"),
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    found = by_id(queries.scan_secrets(spark, folder), texts)
    assert found[len(texts) - 2]["n_assign"] == found[len(texts) - 2]["n_access"] == found[len(texts) - 1]["n_hex"] == 1
    for i, text in texts.items():
        spans = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            hits = [m for m in pattern.finditer(text or "") if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
            assert found[i][f"n_{kind}"] == len(hits)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        spans = [span for _, _, span in sorted(spans)]
        assert found[i]["base_sha256"] == sha256(",".join(spans))
        assert set(spans) <= set(found[i]["spans"].split(","))


def test_held_out_toxic_texts_are_found(spark, folder, texts):
    found = by_id(queries.score_toxicity(spark, folder), texts)
    for i, r in found.items():
        assert r["held_out"] == (fold(i, 3) == 1) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)
    unseen = {kind: [r["predicted"] for i, r in found.items() if r["held_out"] and (i < 240 and i % 4 == 0) == kind] for kind in (True, False)}
    assert all(unseen[True]) and sum(unseen[False]) <= 0.05 * len(unseen[False])  # rare words may look toxic by chance


def test_digests_of_tokens_and_of_what_they_decode_to(spark, folder, texts):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.encode_texts(spark, folder), texts)
    for i, text in texts.items():
        ids = known.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids) and found[i]["ids_sha256"] == sha256(" ".join(map(str, ids)))
        assert found[i]["decoded_sha256"] == sha256(text or "")


def test_near_duplicate_groups_equal_all_pairs(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(queries.find_near_duplicates(spark, folder), texts)
    assert len(set(group.values())) < len(texts)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts
    }


def test_the_pipeline_keeps_one_copy_and_hides_secrets(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not any("hunter2hunter2" in text for text in kept.values())
    assert sum(texts[5][:-1] in text for text in kept.values()) == 1
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in encoded} <= set(kept)
    assert encoded and all(r["n_tokens"] == len(r["token_ids"]) for r in encoded)
