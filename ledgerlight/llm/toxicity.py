"""Score toxicity by compression distance.

Two zstandard dictionaries are learned: one from words that toxic texts share
and ordinary ones hardly have, one from the words of ordinary texts.  A window of text (one word) is
compressed with both.  It is suspicious if the toxic dictionary covers it in
about one match while the ordinary one needs more.  How many distinct
suspicious windows make a document toxic is calibrated on labelled texts that
the dictionaries have not seen.

zstandard counts whole bytes and its shortest match is three bytes, too coarse
for single words.  So every byte is written as a fixed code of four bytes first,
which makes the compressed length tell how many phrases cover a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import md5

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

_CODES = [md5(bytes([i])).digest()[:4] for i in range(256)]
_EDGES = b".,;:!?\"'()[]{}#*$%&|<>-_"
_LEVEL = 6
#: Places in a dictionary that are tried for a match, as a power of two; with fewer, one of many words alike is missed.
_SEARCH = 10
#: A worker forgets its word verdicts beyond this number.
_REMEMBERED = 400_000
#: Numbers of distinct suspicious windows that are told apart; the last stands for more.
STEPS = 8
#: A word that many toxic texts share counts as so many windows: one is evidence enough, rarer words may be chance.
_WEIGHT = 3


def windows(text: str) -> set[bytes]:
    """The distinct words of a text in lower case, without punctuation at their edges."""
    return {word.strip(_EDGES) for word in text.lower().encode("utf-8", "surrogatepass").split()} - {b""}


def _wide(word: bytes) -> bytes:
    return b"".join([_CODES[byte] for byte in b" " + word + b" "])


def _dictionary(words: list[bytes], size: int) -> bytes:
    """Content of a dictionary of at most ``size`` bytes trained on the words; all of them if they fit."""
    samples = list(map(_wide, words))
    whole = b"".join(samples)
    return whole if len(whole) <= size else zstandard.train_dictionary(size, samples, level=_LEVEL, k=64, d=8).as_bytes()


def _coder(content: bytes) -> zstandard.ZstdCompressor:
    shape = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=64, dict_size=len(content), search_log=_SEARCH, write_content_size=False, write_dict_id=False
    )
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=shape)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=shape)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    longest: int = 0  # most bytes that a suspicious window takes with the toxic dictionary
    gap: int = 0  # and the least bytes that the ordinary dictionary takes on top
    scores: tuple[float, ...] = ()  # by number of suspicious windows
    frequent: frozenset[bytes] = frozenset()  # words that count as several windows

    @cached_property
    def _coders(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _coder(self.toxic), _coder(self.ordinary)

    @cached_property
    def _known(self) -> dict[bytes, int]:
        return {}

    def distance(self, word: bytes) -> int:
        """Bytes that the ordinary dictionary takes beyond the toxic one; 0 where the toxic one needs several matches."""
        known = self._known.get(word)
        if known is None:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            wide = _wide(word)
            near = len(self._coders[0].compress(wide))
            known = max(len(self._coders[1].compress(wide)) - near, 0) if near <= self.longest else 0
            self._known[word] = known
        return known

    def hits(self, words: Iterable[bytes]) -> int:
        """Suspicious windows among distinct words, counted up to the last step."""
        return min(sum(self.weight(word) for word in words if self.distance(word) >= self.gap), STEPS - 1)

    def weight(self, word: bytes) -> int:
        return _WEIGHT if word in self.frequent else 1

    def score(self, text: str | None) -> float:
        return self.scores[self.hits(windows(text)) if self.toxic and isinstance(text, str) else 0]


@F.pandas_udf(ArrayType(BinaryType()))
def _word_sets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(windows(t)))


def learning_rows(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list, list]:
    """Rows (distinct words, label) of at most ``most`` labelled documents: three quarters, and the rest.

    They are drawn by a hash of doc_id from the labels alone, so only the texts of those
    documents move.  A drawn document without text or row in ``docs`` is left out, and one
    with several labels is toxic if any of them says so.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.withColumn("_draw", F.xxhash64("doc_id")).orderBy("_draw", "doc_id").limit(most)
    chosen = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    rows = chosen.select("_draw", "toxic", _word_sets("text").alias("words")).toLocalIterator()
    parts: tuple[list, list] = ([], [])
    for row in rows:
        parts[row["_draw"] % 4 == 0].append((frozenset(map(bytes, row["words"])), bool(row["toxic"])))
    return parts


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, least_texts: int = 3, least_ratio: float = 30) -> ToxicityModel:
    """Fit on the ``text`` of at most ``most_rows`` documents and their ``toxic`` (0 or 1) in ``labels``."""
    return fit_toxicity(*learning_rows(docs, labels, most_rows), least_texts, least_ratio)


def fit_toxicity(seen: list, unseen: list, least_texts: int = 3, least_ratio: float = 30, frequent_share: float = 0.04) -> ToxicityModel:
    """Learn words from the rows (distinct words, label) in ``seen``, and scores from those in ``unseen``.

    A word enters the toxic dictionary if so many different toxic texts have it and
    its share of them is so many times its share of the ordinary texts.  The number
    is fixed, so that words of a language with few texts enter as well.  Where there
    is no such word, two texts are enough.  Words in ``frequent_share`` of the toxic
    texts and in no ordinary one weigh more.  Without any word, every text gets the
    share of toxic rows, at most 0.5, as its score.
    """
    texts = list(dict.fromkeys(seen))
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for words, toxic in texts:
        counts[toxic].update(words)
    n_toxic = sum(toxic for _, toxic in texts)
    ratio = least_ratio * n_toxic / max(len(texts) - n_toxic, 1)
    for least in (least_texts, 2):
        shared = sorted(w for w, n in counts[True].items() if n >= least and n >= ratio * counts[False][w])
        if shared:
            break
    share = sum(toxic for _, toxic in seen + unseen) / max(len(seen) + len(unseen), 1)
    if not shared:
        return ToxicityModel(b"", b"", scores=(min(share, 0.5),))
    many = max(least_texts, frequent_share * n_toxic)
    frequent = frozenset(w for w in shared if counts[True][w] >= many and w not in counts[False])
    for word in shared:
        del counts[False][word]
    common = [w for w, _ in sorted(counts[False].items(), key=lambda x: (x[1], x[0]))[-8000:]]
    model = ToxicityModel(_dictionary(shared, 256 << 10), _dictionary(common, 96 << 10), frequent=frequent)
    model = replace(model, longest=int(np.median([len(model._coders[0].compress(_wide(w))) for w in shared])))
    distances = [([(d, model.weight(w)) for w in words if (d := model.distance(w))], toxic) for words, toxic in unseen]
    # the gap and number of windows that tell unseen toxic and ordinary texts apart best; of equal ones the smallest
    tried = []
    for gap in range(1, 9):
        found = [(min(sum(weight for d, weight in each if d >= gap), STEPS - 1), toxic) for each, toxic in distances]
        for least in range(1, STEPS):
            right = [np.mean([(hits >= least) == kind for hits, toxic in found if toxic == kind] or [0]) for kind in (True, False)]
            tried.append((-round(float(sum(right)), 3), gap, least, found))
    _, gap, _, found = min(tried, key=lambda x: x[:3])
    scores = []
    for step in range(STEPS):
        kinds = [toxic for hits, toxic in found if hits == step]
        scores.append((sum(kinds) + (share if step == 0 else 0.8)) / (len(kinds) + 1))
    return replace(model, gap=gap, scores=tuple(np.maximum.accumulate(scores).tolist()))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, from the whole text alone; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))
