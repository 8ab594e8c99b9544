"""Clean documents line by line, then reject those that lost too much text.

Every line is held against rules for punctuation, navigation and boilerplate.
Lines that fail are removed; a document that loses more than half of its text
this way is rejected.  Documents that are too short or mostly repeat themselves
are rejected as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlight.llm.text import WORD_SPACE, struct_of

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(".!?:;…\"'”’)»。！？")
#: A line of at least so many characters is prose even without a sentence end.
LONG_LINE = 40
MOST_LOST = 0.5
WINDOW = 8
LEAST_WORDS = 20
#: Percentage of words in repeated windows above which a text is rejected.
MOST_REPEATED = 30
_SEPARATORS = {b"|", b">", b"<", b"/", b"-", b"*", "»".encode(), "•".encode(), "·".encode()}
#: Notices that web pages carry besides their text: English, German, French, Spanish.
_BOILERPLATE = re.compile(
    r"all rights reserved|terms of (use|service)|privacy policy|cookie policy|uses? cookies|enable javascript|"
    r"subscribe to our|click here|lorem ipsum|licen[sc]ed under|"
    r"alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|verwende[nt] cookies|javascript aktivieren|"
    r"newsletter abonnieren|klicken sie hier|lizenziert unter|"
    r"tous droits réservés|conditions d['’]utilisation|politique de confidentialité|utilise(nt)? des cookies|activer javascript|"
    r"abonnez-vous à|cliquez ici|sous licence|"
    r"todos los derechos reservados|(términos|condiciones) de uso|política de (privacidad|cookies)|utiliza(mos)? cookies|"
    r"(active|habilite) javascript|suscríbase a|haga clic aquí|bajo (la )?licencia",
    re.IGNORECASE,
)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def line_fails(line: str) -> str | None:
    """The rule that a line with words breaks, or None."""
    words = line.encode("utf-8", "surrogatepass").split()
    size = sum(map(len, words))
    if sum(word in _SEPARATORS for word in words) * 4 >= len(words) and len(words) > 3:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) * 8 > size or sum(word.endswith((b"!!", b"??", b"!!.")) for word in words) * 3 > len(words) > 3:
        return "punctuation"
    if len(line) < LONG_LINE and not line.rstrip().endswith(SENTENCE_ENDS):
        return "punctuation"
    if len(line) < 300 and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    each = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    joined = np.zeros(windows, dtype=np.uint64)
    for k in range(WINDOW):
        joined = joined * _ODD + each[k : k + windows]
    ordered = np.sort(joined)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(joined, np.unique(again)))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


@dataclass(frozen=True)
class Assessment:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    text: str


def assess(text: str | None) -> Assessment:
    """Figures, verdict and cleaned text of one document; a null text has no words."""
    text = text if isinstance(text, str) else ""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, WORD_SPACE))
    seen: set[str] = set()
    repeats, lost, left = 0, 0, []
    for line in text.split("\n"):
        if not line.strip(WORD_SPACE):
            left.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        if line_fails(line):
            lost += len(line) - sum(map(line.count, WORD_SPACE))
        else:
            left.append(line)
    again = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * again > MOST_REPEATED * len(words)
    return Assessment(
        len(words), chars, sum(map(text.count, SYMBOLS)), repeats, again, failed, not failed and lost <= MOST_LOST * chars, "\n".join(left)
    )


_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.pandas_udf(struct_of(**dict.fromkeys(_FIGURES, "long"), base_failed="boolean", kept="boolean"))
def quality_figures(texts: pd.Series) -> pd.DataFrame:
    """Figures and verdict of each text."""
    columns = (*_FIGURES, "base_failed", "kept")
    rows = []
    for text in texts:
        found = assess(text)
        rows.append([getattr(found, name) for name in columns])
    return pd.DataFrame(rows, columns=list(columns))


@F.pandas_udf(StringType())
def cleaned_text(texts: pd.Series) -> pd.Series:
    """Each text without its failed lines; null where the document is rejected."""
    results = []
    for text in texts:
        found = assess(text)
        results.append(found.text if found.kept else None)
    return pd.Series(results, dtype=object)


def assess_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the quality figures, ``base_failed`` and ``kept``; columns of these names are replaced.

    A null text counts as empty: it has no words and is not kept.  Repeated rows get equal figures.
    """
    figures = docs.withColumn("_quality", quality_figures("text"))
    return figures.withColumns({c: F.col(f"_quality.{c}") for c in (*_FIGURES, "base_failed", "kept")}).drop("_quality")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; ``n_chars`` follows the text.

    Null and empty texts are too short to pass.  Repeated rows pass or go together.
    """
    # a deterministic function would run a second time for the filter
    cleaned = docs.withColumn("text", cleaned_text.asNondeterministic()("text")).filter(F.col("text").isNotNull())
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
