"""Mine phrases whose words keep company more often than their parts suggest.

Phrases are counted level by level.  The frequent words get ids by rank, so a pair of
neighbouring words is a cell in a table of ids by ids.  The table is cut into tiles: the
tile of the most frequent words is full and is counted by direct address with
``numpy.bincount``; pairs in the sparse tiles are sorted and counted as coordinates.
Frequent pairs are then ranked and numbered in their turn, and two neighbouring pairs
that overlap are a phrase of three words, and so on.

A phrase can be frequent only if its parts are, so other cells are skipped.  Workers
hold at most ``most_units`` numbered phrases of each length.  Should there be more
frequent ones, phrases with a part beyond the table are counted by their text instead,
so every count stays exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.positions import with_position
from ledgerlight.llm.text import struct_of
from ledgerlight.session import StageTables

#: Ends a piece of text; this byte occurs in no UTF-8 text.
_BREAK = b"\xff"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
#: Bytes of text that a worker splits into words at a time.
_CHUNK = 8 << 20
#: Ids below this number form the tile that is counted by direct address.
TILE = 1024

_WORD_COUNTS = struct_of(lang="string", phrase="binary", n="long")
_PAIR_COUNTS = struct_of(code="long", lang="string", phrase="binary", n="long")


def _words(texts: list[bytes]) -> list[bytes]:
    """The words of the texts in order, with a mark where a piece ends."""
    text = _BREAK.join(texts).translate(_FOLD).replace(_BREAK, b" " + _BREAK + b" ")
    # not split(): a control character may be part of a word
    return [word for word in text.split(b" ") if word]


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of the texts, a bounded number of texts of one language at a time."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"], strict=True):
            waiting[lang].append(text)
            size += len(text)
            if size > _CHUNK:
                # texts of rare languages wait for company; the largest group goes first
                largest = max(waiting, key=lambda x: sum(map(len, waiting[x])))
                texts = waiting.pop(largest)
                size -= sum(map(len, texts))
                yield largest, _words(texts)
    for lang, texts in waiting.items():
        yield lang, _words(texts)


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, words in _chunks(frames):
        counts = Counter(words)
        counts.pop(_BREAK, None)
        yield pd.DataFrame({"lang": lang, "phrase": list(counts), "n": list(counts.values())})


class _Numbered:
    """Ids from 1 of the most frequent phrases of each length, as workers look them up."""

    def __init__(self) -> None:
        self.words: dict[str, dict[bytes, int]] = {}
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def add_words(self, ranked: pd.DataFrame) -> None:
        for lang, group in ranked.groupby("lang"):
            self.words[lang] = {_BREAK: -1, **dict(zip(map(bytes, group["phrase"]), group["id"], strict=True))}

    def add_pairs(self, ranked: pd.DataFrame) -> None:
        ranked = ranked.sort_values("code")
        self.pairs.append((ranked["code"].to_numpy("int64"), ranked["id"].to_numpy("int64")))

    def ids(self, lang: str, words: list[bytes]) -> np.ndarray:
        """For each word the id of the longest numbered phrases that start there: 0 if unlisted, -1 across pieces."""
        ids = np.fromiter(map(self.words.get(lang, {_BREAK: -1}).get, words, repeat(0)), "int64", len(words))
        for codes, numbers in self.pairs:
            wanted = _codes(ids)
            at = np.minimum(np.searchsorted(codes, wanted), max(len(codes) - 1, 0))
            found = np.where(codes[at] == wanted, numbers[at], 0) if len(codes) else np.zeros_like(wanted)
            ids = np.where((ids[:-1] < 0) | (ids[1:] < 0), -1, found)
        return ids


def _codes(ids: np.ndarray) -> np.ndarray:
    """Each pair of neighbouring ids as one number; 0 where one of them has none."""
    left, right = ids[:-1], ids[1:]
    return np.where((left > 0) & (right > 0), left << 32 | right, 0)


def _count_pairs(frames: Iterator[pd.DataFrame], numbered: _Numbered, spell: bool) -> Iterator[pd.DataFrame]:
    """Counts of neighbouring phrases; with ``spell`` also those that have no code, by their text."""
    tile = np.zeros(TILE * TILE, "int64")
    length = len(numbered.pairs) + 2
    for lang, words in _chunks(frames):
        ids = numbered.ids(lang, words)
        codes = _codes(ids)
        coded = codes[codes > 0]
        left, right = coded >> 32, coded & 0xFFFFFFFF
        full = (left < TILE) & (right < TILE)
        tile += np.bincount(left[full] * TILE + right[full], minlength=len(tile))
        cells, counts = np.unique(coded[~full], return_counts=True)
        yield pd.DataFrame({"code": cells, "lang": None, "phrase": None, "n": counts})
        if spell:
            rest = np.flatnonzero((codes == 0) & (ids[:-1] >= 0) & (ids[1:] >= 0))
            spelled = Counter(b" ".join(words[i : i + length]) for i in rest)
            yield pd.DataFrame({"code": 0, "lang": lang, "phrase": list(spelled), "n": list(spelled.values())})
    cells = np.flatnonzero(tile)
    yield pd.DataFrame({"code": cells // TILE << 32 | cells % TILE, "lang": None, "phrase": None, "n": tile[cells]})


def _pair_counts(docs: DataFrame, numbered: Broadcast, spell: bool) -> DataFrame:
    found = docs.mapInPandas(lambda frames: _count_pairs(frames, numbered.value, spell), _PAIR_COUNTS)
    return found.groupBy("code", "lang", "phrase").agg(F.sum("n").alias("n"))


def count_phrases(
    docs: DataFrame, tables: StageTables, longest: int = 4, least: int = 30, most_units: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases (lang, phrase, words, n) and each language's word count (lang, total).

    A phrase of 1 to ``longest`` words is frequent if it occurs ``least`` times within
    pieces of text, overlaps included.  ``docs`` has text and lang; a null lang counts as
    ``und`` and a null text as empty.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    words = tables.keep(texts.mapInPandas(_count_words, _WORD_COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    units = words.filter(F.col("n") >= least).withColumn("code", F.lit(0).cast("long"))
    numbered, spell, levels = _Numbered(), False, []
    for length in range(1, longest + 1):
        order = [F.desc("n"), F.col("lang"), F.col("phrase")]
        units = with_position(units.withColumn("spelled", F.col("code") == 0), order, tables, f"phrases{length}")
        units = units.withColumn("id", F.col("position") + 1)
        levels.append(units.select("lang", "phrase", F.lit(length).alias("words"), "n"))
        if length == longest:
            break
        listed = F.col("id") <= most_units
        if length == 1:
            numbered.add_words(units.filter(listed).select("lang", "phrase", "id").toPandas())
        else:
            listed = listed & ~F.col("spelled")
            numbered.add_pairs(units.filter(listed).select("code", "id").toPandas())
        # once a frequent phrase is not listed, longer ones may hide behind it
        spell = spell or not units.filter(~listed).isEmpty()
        counted = tables.keep(_pair_counts(texts, context.broadcast(numbered), spell).filter(F.col("n") >= least), f"pairs{length + 1}")
        units = _spelled_out(counted, units)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.withColumn("phrase", F.col("phrase").cast("string")), totals


def _spelled_out(counted: DataFrame, units: DataFrame) -> DataFrame:
    """Counted pairs with the text of their phrases: the left one and the last word of the right one."""
    left = units.select(F.col("id").alias("_left"), F.col("lang").alias("_lang"), F.col("phrase").cast("string").alias("_start"))
    right = units.select(F.col("id").alias("_right"), F.substring_index(F.col("phrase").cast("string"), " ", -1).alias("_end"))
    coded = counted.filter("code > 0").withColumns({"_left": F.shiftright("code", 32), "_right": F.col("code").bitwiseAND(F.lit(0xFFFFFFFF))})
    named = coded.join(left, "_left").join(right, "_right")
    phrase = F.concat_ws(" ", "_start", "_end").cast("binary")
    return named.select(F.col("_lang").alias("lang"), phrase.alias("phrase"), "n", "code").unionByName(
        counted.filter("code = 0").select("lang", "phrase", "n", "code")
    )


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the counts ``l`` and ``r`` of the parts at their weakest cut, and the score.

    The score of a cut is ``2000000 * a / (l + r)``, rounded down.  The lowest counts, and
    of equal ones the cut after fewer words.
    """
    parts = phrases.select("lang", F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    cuts = phrases.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"_first": F.expr("substring_index(phrase, ' ', k)"), "_rest": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(parts.select("lang", F.col("_part").alias("_first"), F.col("_n").alias("l")), ["lang", "_first"])
    cuts = cuts.join(parts.select("lang", F.col("_part").alias("_rest"), F.col("_n").alias("r")), ["lang", "_rest"])
    scored = cuts.withColumn("score", F.expr("(2000000 * cast(a as decimal(38,0))) div (cast(l as decimal(38,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    return weakest.select("lang", "phrase", "words", "a", "_cut.l", "_cut.r", "_cut.score")


def _without_fragments(scored: DataFrame, share: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    inside = scored.filter("words > 2").select(
        "lang", F.col("a").alias("_longer"), F.split("phrase", " ").alias("_w"), F.explode(F.expr("sequence(2, words - 1)")).alias("_size")
    )
    inside = inside.select(
        "lang", "_longer", F.explode(F.expr("transform(sequence(1, size(_w) - _size + 1), i -> array_join(slice(_w, i, _size), ' '))")).alias("phrase")
    )
    most = inside.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    apart = F.expr(f"_longer is null or 100 * cast(_longer as decimal(38,0)) < {int(share)} * cast(a as decimal(38,0))")
    return scored.join(most, ["lang", "phrase"], "left").filter(apart).drop("_longer")


def mine_collocations(
    docs: DataFrame, tables: StageTables, longest: int = 4, least: int = 30, share: int = 80, top: int = 2000, most_units: int = 1 << 20
) -> DataFrame:
    """Each language's ``top`` collocations: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the
    language.  A phrase is left out if a longer one that holds it has at least ``share``
    percent of its count.  Ties go to the more frequent phrase, then to the one that
    sorts first by its bytes.  Repeated rows count as often as they occur; texts
    without words and empty tables give no rows.  Other columns are ignored.
    """
    phrases, totals = count_phrases(docs, tables, longest, least, most_units)
    found = _without_fragments(score_phrases(tables.keep(phrases, "phrases")), share)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
