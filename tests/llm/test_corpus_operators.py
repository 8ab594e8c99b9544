"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, chats and credentials here are made up for the tests.
"""

import os
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlight.llm import (
    byte_pairs,
    chat,
    language,
    mixing,
    near_duplicates,
    neighbours,
    quality_rules,
    secrets,
    sharding,
    toxicity,
)
from ledgerlight.session import StageTables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, position string"


def documents(spark, texts, langs=None, sources=None):
    """Documents with two columns whose names the operators use themselves."""
    rows = [
        (i, t, (langs or {}).get(i), sources[i] if sources else "s", len(t or ""), "own", "own") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40)) for _ in range(words))


ODD = [None, "", "   \n", "one", "A b", "x" * 30_000, prose(1), prose(1)]


# ---- mixing ---------------------------------------------------------------------------------

def test_targets_stop_at_three_times_the_source(spark):
    rows = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 900, 1.0), ("d", 0, 5.0)], "source string, source_size long, weight double")
    target = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert target["a"] == 300 and target["d"] == 0
    assert target["b"] + target["c"] == pytest.approx(1700) and target["b"] == pytest.approx(2 * target["c"])


def test_mix_comes_near_its_targets_and_repeats_whole_rows(spark):
    texts = [prose(i, 5 + i % 50) for i in range(600)] + [None, ""]
    sources = [None if i % 7 == 0 else f"s{i % 3}" for i in range(602)]
    docs = documents(spark, texts, sources=sources)
    tables = StageTables(spark, "test")
    mixed = mixing.mix_documents(docs, (5.0, 2.0, 1.0), tables)
    assert mixed.columns == docs.columns
    size = {s: sum(len((t or "").split()) for t, x in zip(texts, sources, strict=True) if x == s) for s in {*sources}}
    taken = Counter()
    rows = mixed.collect()
    for row in rows:
        taken[row["source"]] += len((row["text"] or "").split())
    total = sum(size.values())
    weights = {"s0": 5, "s1": 2, "s2": 1, None: 5}
    fixed = {s for s in size if weights[s] * total / 13 > 3 * size[s]}
    assert not fixed
    for source, weight in weights.items():
        assert taken[source] == pytest.approx(weight * total / 13, rel=0.03)
    again = mixing.mix_documents(docs.repartition(3), (5.0, 2.0, 1.0), StageTables(spark, "test")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_an_empty_corpus_stays_empty(spark):
    assert mixing.mix_documents(documents(spark, []), (1.0,), StageTables(spark, "test")).count() == 0


# ---- sharding -------------------------------------------------------------------------------

def test_cuts_reach_the_smallest_possible_largest_shard():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes, shards = rng.integers(0, 30, size=rng.integers(3, 9)), int(rng.integers(2, 4))
        cuts = sharding.minimax_cuts(sizes, shards)
        assert cuts[-1] == len(sizes) and cuts == sorted(cuts)
        largest = max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts, strict=False))
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True))
            for c in combinations([*range(len(sizes) + 1)] * 2, shards - 1)
            if list(c) == sorted(c)
        )
        assert largest == best


def test_shards_hold_every_row_once_and_equal_texts_together(spark):
    texts = [*ODD, *[prose(i) for i in range(200)], *[prose(5)] * 30]
    rows = sharding.shard_documents(documents(spark, texts), 4, StageTables(spark, "test")).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        by_text.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert all(len(shards) == 1 for shards in by_text.values())
    assert sharding.shard_documents(documents(spark, []), 4, StageTables(spark, "test")).count() == 0


# ---- language -------------------------------------------------------------------------------

def test_languages_of_unseen_texts(spark):
    words = {"xx": "klop brum snark wibble", "yy": "ñau ñeo çiça louñ", "zz": "жук мир дом лес"}
    rng = random.Random(4)
    texts = [" ".join(rng.choices(words[k].split(), k=12)) for k in words for _ in range(30)]
    names = [k for k in words for _ in range(30)]
    docs = documents(spark, texts, langs=dict(enumerate(names)))
    model = language.learn_languages(docs.filter("doc_id % 3 != 0"))
    found = language.identify_languages(documents(spark, [*texts, None, "", "12 34!"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == [*names, "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing).collect()} == {"und"}


# ---- quality --------------------------------------------------------------------------------

def test_repeated_words_match_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_failed_lines_go_and_hollow_documents_are_rejected(spark):
    good = prose(6, 40) + "."
    menu = "Home | News | Sport | Shop | About | Help"
    texts = [f"{menu}\n{good}", "\n".join([menu] * 3 + [prose(7, 21)[:60] + "."]), good, None, "short text."]
    kept = {r["doc_id"]: r for r in quality_rules.clean_documents(documents(spark, texts)).collect()}
    assert set(kept) == {0, 2}
    assert kept[0]["text"] == good == kept[2]["text"] and kept[0]["n_chars"] == len(good)
    assert quality_rules.assess_documents(documents(spark, ODD)).count() == len(ODD)


def test_license_notices_are_boilerplate():
    assert quality_rules.line_fails("This work is licensed under the GNU General Public License, version 3.") == "boilerplate"
    assert quality_rules.line_fails("She got her driving license under the old rules, years ago.") is None


@pytest.mark.parametrize("notice", [
    "© 2019 Beispiel GmbH, alle Rechte vorbehalten, Abdruck nur mit Genehmigung.",
    "En poursuivant, vous acceptez notre politique de confidentialité.",
    "Este sitio utiliza cookies para mejorar la experiencia de sus visitantes.",
])
def test_notices_of_other_languages_are_boilerplate(notice):
    assert quality_rules.line_fails(notice) == "boilerplate"


# ---- secrets --------------------------------------------------------------------------------

def test_secrets_are_found_and_masked():
    random_key = "q7Zk2pXv9LmT4sRw8NcB1yHd6GfJ"
    text = f"é password: hunter2hunter2 then AKIA{'Q7' * 8} and {'0a1b' * 5} or {random_key} end"
    spans = secrets.find_secrets(text)
    assert [text[a:b] for _, a, b in spans] == ["password: hunter2hunter2", "AKIA" + "Q7" * 8, "0a1b" * 5, random_key]
    assert [kind for kind, _, _ in spans] == list(secrets.KINDS)
    assert secrets.mask_secrets(text, "#") == "é # then # and # or # end"
    assert secrets.find_secrets("token: short secret=token: abcdefghijklmnop") == []
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "some/long/path/to-a-file2024", "a" * 60 + "1", None, ""):
        assert not [s for s in secrets.find_secrets(harmless) if s[0] == "entropy"]


def test_sliding_entropy_matches_a_full_count():
    rng = random.Random(8)
    for _ in range(100):
        value = "".join(rng.choices("abcdef0123", k=rng.randrange(20, 60)))
        full = max(-sum(n / 20 * np.log2(n / 20) for n in Counter(value[i : i + 20]).values()) for i in range(len(value) - 19))
        assert secrets.most_entropy(value) == pytest.approx(full)


@pytest.mark.parametrize("signs", ["0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz0123456789", string.ascii_letters + string.digits])
def test_generated_keys_of_any_length_are_found(signs):
    rng = random.Random(16)
    for length in (20, 24, 32, 40):
        keys = ["".join(rng.choices(signs, k=length)) for _ in range(1000)]  # made up for the test
        assert sum(bool(secrets.find_secrets(f"see {key} here")) for key in keys) >= 950
    assert secrets.find_secrets("archive/2024/01/15/the-quick-brown-fox-jumps report_2023_final_version_2_draft") == []


# ---- toxicity -------------------------------------------------------------------------------

def test_toxic_texts_score_higher(spark):
    texts = [prose(i, 80) + (" you are a vile grubworm, " + prose(-i, 5) if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.learn_toxicity(docs, docs.filter("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(documents(spark, [*texts, None, ""]), model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] < 0.5
    assert toxicity.learn_toxicity(docs, docs.limit(0)).scores == (0.0,)


def test_toxic_words_of_a_small_language_count(spark):
    rng = random.Random(15)
    texts = []
    for i in range(2000):
        small = i % 25 < 2
        words = [f"ñu{rng.randrange(90)}" for _ in range(40)] if small else [prose(i, 40)]
        if i % 25 == 0:
            words += rng.sample([f"çabruto{k}z" for k in "abcdefghijklmnopqrstuvwxyz"], 4)
        elif i % 4 == 0 and not small:
            words += ["grubworm", "mudbrain"]
        texts.append(" ".join(words))
    toxic = [i for i, t in enumerate(texts) if "çabruto" in t or "grubworm" in t]
    docs = documents(spark, texts).withColumn("toxic", F.col("doc_id").isin(toxic).cast("int"))
    scores = toxicity.score_documents(docs.filter("doc_id >= 1500"), toxicity.learn_toxicity(docs, docs.filter("doc_id < 1500"))).collect()
    assert {r["doc_id"] for r in scores if r["score"] >= 0.7} == {i for i in toxic if i >= 1500}


# ---- chat -----------------------------------------------------------------------------------

def test_formatted_turns_read_back_exactly():
    rng = random.Random(9)
    pieces = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "assistant", "<\\|", "é"]
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "odd\nrole\\n"]), "".join(rng.choices(pieces, k=rng.randrange(6)))) for _ in range(4)]
        text, spans = chat.format_turns(turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]


@pytest.mark.parametrize("record", [
    '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
    '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
    '{"prompt": "hi", "response": "yo"}',
    '{"instruction": "hi", "input": "", "output": "yo"}',
])
def test_layouts_become_the_same_turns(record):
    assert chat.canonical_turns(record) == [("user", "hi"), ("assistant", "yo")]
    assert chat.canonical_turns('{"other": 1}') == chat.canonical_turns(None) == []


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ('{"prompt": "hi", "messages": [{"role": "user", "content": "hi"}]}', ("messages", [("user", "hi")])),
        ('{"system": "be kind", "conversations": [{"from": "human", "value": "hi"}]}', ("conversations", [("system", "be kind"), ("user", "hi")])),
        ('{"system": "no", "messages": [{"role": "system", "content": "yes"}]}', ("messages", [("system", "yes")])),
        ('{"messages": []}', ("messages", [])),
        ('{"messages": ["hi"]}', (chat.UNKNOWN, [])),
        ('{"messages": [{"role": "user", "content": "hi"}, "yo"]}', (chat.UNKNOWN, [])),
        ("not json", (chat.UNKNOWN, [])),
        ("[" * 100_000, (chat.UNKNOWN, [])),
        ("[1]", (chat.UNKNOWN, [])),
        ("", (None, [])),
    ],
)
def test_broken_and_mixed_records_do_not_stop_a_job(record, expected):
    assert chat.read_record(record) == expected


def test_other_fields_do_not_hide_a_conversation(spark):
    # made-up chats
    known = '{"id": 7, "conversations": [{"from": "human", "value": "hi", "at": 1}, {"from": "gpt", "value": "yo"}]}'
    assert chat.canonical_turns(known) == [("user", "hi"), ("assistant", "yo")]
    records = spark.createDataFrame([(known,), ('{"dialogue": ["hi"]}',), (None,)], "record string")
    found = {r["record"]: (r["layout"], r["formatted"] != "") for r in chat.format_records(records).collect()}
    assert list(found.values()) == [("conversations", True), ("unknown", False), (None, False)]


def test_conversations_keep_order_and_nulls(spark):
    rows = [(1, 2, "assistant", None), (1, 1, "user", "hi"), (1, None, "user", "late"), (2, 0, None, "x")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["n_turns"]) == (3, 0, 1)


# ---- neighbours -----------------------------------------------------------------------------

def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(600, 20)).astype("float32")
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [0.0] * 20), (640, [float("nan")] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=8).orderBy("query_id", "rank").collect()
    exact, hits = vectors.astype("float64"), 0
    for query in range(0, 600, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores.round(12)))[:8]
        hits += len(set(best) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 30 * 8 and hits >= 0.95 * len(found)
    assert [r["vec_id"] for r in found if r["query_id"] == 40] == list(range(50, 58))
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


# ---- byte pairs -----------------------------------------------------------------------------

def test_tokens_equal_those_of_tiktoken():
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_pairs.Encoder(ranks), random.Random(11)
    texts = ["".join(rng.choices(" \n\t\x1c\x85\xa0ab'sé1²!中", k=rng.randrange(15))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdeth", k=n)) for n in range(1, 300, 7)] + ["x" * 20_000, "", prose(1)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == known.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_tokens_stay_the_same_when_words_are_forgotten(monkeypatch):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "_TOGETHER", 2000)
    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 5000)
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(14)
    pieces = ["tion", "ing", "a", "é", "🙂", "\0", " ", "  ", " the", "!", "12", "漢", "\n", "q" * 20]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(120))) for _ in range(1500)] + ["\0\0", "", None]
    encoder = byte_pairs.Encoder(ranks)
    assert list(encoder.encode_all(texts)) == [known.encode_ordinary(text or "") for text in texts]


# ---- near-duplicates ------------------------------------------------------------------------

@pytest.mark.parametrize("chunk", [512, 2])
def test_components_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "_CHUNK", chunk)
    rng, texts = random.Random(12), []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for at in rng.sample(range(120), rng.randrange(0, 5)):
                copy[at] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += [*ODD, "a B", texts[0].upper()]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    found = near_duplicates.group_near_duplicates(documents(spark, texts), StageTables(spark, "test"), words=3, similarity=0.85)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == label
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows.values())
    assert near_duplicates.group_near_duplicates(documents(spark, []), StageTables(spark, "test")).count() == 0


def test_chunks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CHUNK", 4)
    words = prose(13, 200).split()
    texts = [" ".join([*words[:i], f"new{i}", *words[i + 1 :]]) for i in range(0, 60, 2)]
    found = near_duplicates.group_near_duplicates(documents(spark, texts), StageTables(spark, "test"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_nodes_near_the_lead_are_not_compared_with_each_other(spark):
    compared = spark.range(5000).selectExpr("7L AS bucket", "id AS node", "0L AS lead", "60L AS n_shingles", "id > 2 OR id = 0 AS near")
    members = spark.createDataFrame([(8, 1, 1, 60, 1), (8, 2, 1, 60, 1)], "bucket long, node long, lead long, n_shingles long, chunks int")
    dealt = near_duplicates.dealt_chunks(members, compared).cache()
    pairs = {tuple(r) for r in dealt.select("bucket", "low", "high").distinct().collect()}
    # ten chunks near the lead and one of the two other nodes: 11 pairs of chunks, where all pairs would be 66
    assert pairs == {(8, 0, 0), *((7, 0, other) for other in range(11))}
    assert dealt.filter("bucket = 7").select("node").distinct().count() == 5000
    tight = near_duplicates.dealt_chunks(members, compared.filter("near"))
    assert tight.filter("bucket = 7").isEmpty()


def test_rows_delivered_twice_or_without_id_stay_once(spark):
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, d), (3, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (2, b), (None, c), (None, d)])
