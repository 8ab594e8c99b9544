"""Find and mask secrets in texts.

Three patterns name the plain cases: assigned passwords and tokens, access key
ids, and long hexadecimal strings.  Other strings are judged by the Shannon
entropy of a window that slides over them, with a threshold per character
class; counts are updated as a character enters and another leaves.  Strings on
an allow-list, such as UUIDs, are left alone.
"""

from __future__ import annotations

import re
from hashlib import sha256
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlight.llm.text import struct_of

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII,
)
LEAST_ASSIGNED = 12
# greedy runs: the least length may stand in the pattern without changing what matches
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
WINDOW = 20
#: Least bits per character within a window, by the characters a string uses: 99 of 100 random keys of one window have more.
THRESHOLDS = ((re.compile(r"[0-9a-fA-F]+"), 2.88), (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.34), (re.compile(r".+"), 3.64))
#: Strings that look random but are not secrets.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"),
    re.compile(r"[A-Za-z]*(?:[/_=+-]+[A-Za-z]+)*[/_=+-]*[0-9]{0,4}"),
    # paths and names made of words and numbers
    re.compile(r"[/_=+-]*(?:(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,8})(?:[/_=+-]+|$))+"),
    re.compile(r"(?i:.*(?:abcdefghij|0123456789|1234567890).*)"),
)

Span = tuple[str, int, int]


def most_entropy(value: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any window of a string."""
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = least = 0.0
    for i, char in enumerate(value):
        if i >= window:
            gone = value[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total += weight[n - 1] - weight[n]
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        if i == window - 1 or i >= window and total < least:
            least = total
    return log2(window) - least / window if len(value) >= window else 0.0


def looks_random(value: str) -> bool:
    """Whether a candidate string mixes letters and digits as densely as a random key."""
    if value.isalpha() or not any(map(str.isdigit, value)) or any(rule.fullmatch(value) for rule in ALLOWED):
        return False
    least = next(bits for kind, bits in THRESHOLDS if kind.fullmatch(value))
    return most_entropy(value) >= least


def find_secrets(text: str | None) -> list[Span]:
    """All secrets as (kind, start, end), by start and then kind; a null text has none."""
    if not isinstance(text, str):
        return []
    spans: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    long = " ".join([word for word in text.split() if len(word) >= 16])
    if HEX.search(long):
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(looks_random(value) for value in CANDIDATE.findall(long)):
        plain = sorted(spans, key=lambda s: s[1])
        for m in CANDIDATE.finditer(text):
            if looks_random(m[0]) and not any(start < m.end() and m.start() < end for _, start, end in plain):
                spans.append(("entropy", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mask_secrets(text: str | None, mask: str = "[removed]") -> str | None:
    """The text with every secret replaced; spans that touch or overlap are replaced once."""
    spans = find_secrets(text)
    if not spans:
        return text
    pieces, done, open_end = [], 0, -1
    for _, start, end in spans:
        if start > open_end:
            pieces += [text[done:start], mask]
        open_end = max(open_end, end)
        done = open_end
    return "".join(pieces) + text[done:]


@F.pandas_udf(struct_of(n_assign="long", n_access="long", n_hex="long", base_sha256="string", spans="string"))
def secret_report(texts: pd.Series) -> pd.DataFrame:
    """Counts of the three patterns, a digest of their spans, and all spans as text."""
    rows = []
    for text in texts:
        spans = find_secrets(text)
        plain = [s for s in spans if s[0] != "entropy"]
        counts = [sum(s[0] == kind for s in plain) for kind in KINDS[:3]]
        rows.append([*counts, sha256(listed(plain).encode()).hexdigest(), listed(spans)])
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


@F.pandas_udf(StringType())
def masked_text(texts: pd.Series) -> pd.Series:
    return pd.Series([mask_secrets(t) if isinstance(t, str) else None for t in texts], dtype=object)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with what :func:`secret_report` finds; columns of these names are replaced."""
    found = docs.withColumn("_secrets", secret_report("text"))
    return found.withColumns({c: F.col(f"_secrets.{c}") for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}).drop("_secrets")


def mask_documents(docs: DataFrame) -> DataFrame:
    """Every document, with its secrets masked; ``n_chars`` follows the text."""
    masked = docs.withColumn("text", masked_text("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked
