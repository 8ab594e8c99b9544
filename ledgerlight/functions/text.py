"""Text clean-up: Unicode white-space stripping and letter-boundary title case."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: ASCII controls TAB..CR, the
# information separators 0x1C..0x1F, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
_SPACES = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITESPACE_CLASS = f"[{_SPACES}]"
WHITESPACE_CHARS = "".join(chr(x) for x in range(0x3001) if re.match(WHITESPACE_CLASS, chr(x)))
# Text that starts and ends with visible ASCII characters has nothing to strip.
CLEAN_ENDS = r"\A[!-~](?:[^\n]*[!-~])?\z"
# A word of ASCII letters that is in title case already.
TITLE_WORD = r"\A[A-Z][a-z]*\z"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware); null stays null.

    Text with clean ends (the usual case) stays as it is."""
    return F.when(c.rlike(CLEAN_ENDS), c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def title_case(c: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest.

    ``guinea-BISSAU`` becomes ``Guinea-Bissau``.  Spark's ``initcap`` starts a
    word only after a space, so a space is put after every non-letter, the text
    is title-cased, and exactly those added spaces are taken out again -- three
    code-generated expressions, no per-row Python.  A single word in title case (the
    usual case) stays as it is.
    """
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.when(c.rlike(TITLE_WORD), c).otherwise(F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1"))


def standardize_category(c: Column, missing_token: str = "Nan") -> Column:
    """Strip, title-case, and turn the text left by a missing value back into null."""
    cased = title_case(strip_space(c))
    return F.when(cased != F.lit(missing_token), cased)
