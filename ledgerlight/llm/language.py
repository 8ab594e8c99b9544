"""Language identification with string kernels.

Two texts are compared by the character sequences of one to three letters that
both contain (a blended spectrum of presence features, normalised to unit
length).  Kernel ridge regression, one language against the rest, is fitted on
a bounded sample through a few landmark texts (Nyström), so a text is scored by
two matrix products: its kernel with the landmarks, and the learned weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Character sequences are hashed into this many features.
FEATURES = 1 << 16
LONGEST = 3
_PIECE = 1 << 18
_ROWS = 64
#: Parts of a language that are sampled on their own first, so that no task meets a frequent language whole.
_PARTS = 64


def _features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all sequences of a text, piece by piece, with repeats."""
    for start in range(0, len(text), _PIECE):
        piece = text[start : start + _PIECE + LONGEST - 1].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        joined = np.zeros(len(codes), dtype=np.uint32)
        for n in range(min(LONGEST, len(codes))):
            joined = (joined[: len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            yield (joined ^ (joined >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(16)


def has_letter(text: object) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


@F.pandas_udf(BinaryType())
def present_features(texts: pd.Series) -> pd.Series:
    """One bit for each feature, so that a text of any length takes 8 KB."""

    def packed(text: str) -> bytes:
        present = np.zeros(FEATURES, dtype=bool)
        for features in _features(text):
            present[features] = True
        return np.packbits(present).tobytes()

    return texts.map(packed)


def unpacked(features: bytes) -> np.ndarray:
    """The numbers of the features that ``present_features`` found."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(features, dtype=np.uint8)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # feature -> column of the landmarks, or the last column for none
    landmarks: np.ndarray  # column x landmark, each of unit length
    weights: np.ndarray  # landmark x language

    def kernel(self, rows: list[Iterator[np.ndarray]]) -> np.ndarray:
        present = np.zeros((len(rows), len(self.landmarks) + 1), dtype=np.float32)
        for at, pieces in zip(present, rows, strict=True):
            for features in pieces:
                at[self.columns[features]] = 1
        present = present[:, :-1]
        length = np.sqrt(present.sum(axis=1, keepdims=True))
        return (present @ self.landmarks) / np.maximum(length, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and a score from 0 to 1; ``und`` and 0 without a letter."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        for start in range(0, len(known), _ROWS):
            part = known[start : start + _ROWS]
            fit = self.kernel([_features(texts[i]) for i in part]) @ self.weights
            for i, row in zip(part, fit, strict=True):
                best = int(row.argmax())
                names[i], scores[i] = self.languages[best], min(max((float(row[best]) + 1) / 2, 0.0), 1.0)
        return names, scores


def learning_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` documents of each language that have a letter, drawn by a hash of doc_id."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = usable.select("doc_id", "lang").distinct().withColumn("_draw", F.xxhash64("doc_id"))
    for group in (["lang", F.pmod("_draw", F.lit(_PARTS))], ["lang"]):
        order = Window.partitionBy(*group).orderBy("_draw", "doc_id")
        picked = picked.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_language).drop("_rank")
    picked = picked.drop("_draw")
    return usable.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"], "leftsemi").dropDuplicates(["doc_id", "lang"])


def learn_languages(labelled: DataFrame, per_language: int = 400, landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of a bounded sample of ``labelled``.

    Rows without a language or a letter teach nothing; without any other row the
    model knows no language and answers ``und``.
    """
    rows = learning_sample(labelled, per_language).select("doc_id", "lang", present_features("text").alias("features")).collect()
    rows.sort(key=lambda r: (r["lang"], str(r["doc_id"])))
    if not rows:
        return LanguageModel([], np.zeros(FEATURES, np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    languages = sorted({r["lang"] for r in rows})
    turn: dict[str, int] = {}
    place = []
    for i, r in enumerate(rows):  # landmarks take the languages in turn
        turn[r["lang"]] = turn.get(r["lang"], -1) + 1
        place.append((turn[r["lang"]], i))
    marks = [unpacked(rows[i]["features"]) for _, i in sorted(place)[: max(landmarks, len(languages))]]
    used = np.unique(np.concatenate(marks))
    columns = np.full(FEATURES, len(used), dtype=np.int32)
    columns[used] = np.arange(len(used))
    matrix = np.zeros((len(used), len(marks)), dtype=np.float32)
    for j, features in enumerate(marks):
        matrix[columns[features], j] = 1 / np.sqrt(len(features))
    shell = LanguageModel(languages, columns, matrix, np.zeros((len(marks), 0), np.float32))
    known = np.vstack([shell.kernel([iter([unpacked(r["features"])]) for r in rows[i : i + _ROWS]]) for i in range(0, len(rows), _ROWS)])
    among = matrix.T @ matrix
    wanted = np.where(np.array([[r["lang"] == name for name in languages] for r in rows]), 1.0, -1.0)
    weights = np.linalg.solve(known.T @ known + ridge * (among + 1e-3 * np.eye(len(marks))), known.T @ wanted)
    return LanguageModel(languages, columns, matrix, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    A null text and one without a letter, such as an empty one, give ``und`` and 0.  Repeated rows
    get equal answers, an empty table stays empty, and columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
