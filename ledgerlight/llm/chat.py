"""Bring chat records of any known layout into one form, and format them for training.

A record is a JSON object.  Those of its nested field paths that any layout uses,
sorted and hashed, are its fingerprint, which selects a declared mapping to canonical turns.  Turns are
written with a marker before and after each; what looks like a marker inside a
text is escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerlight.llm.text import struct_of

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record stand: a list of messages, or one field per role.

    ``roles`` names the field of each role in order; ``optional`` fields may be absent.
    """

    name: str
    messages: tuple[str, str, str] | None = None  # the list, and in it the role and the text
    roles: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)  # other names of the canonical roles

    def shapes(self) -> list[set[str]]:
        """The sets of field paths that a record of this layout can have."""
        if self.messages:
            where, role, text = self.messages
            return [{f"{where}[].{role}", f"{where}[].{text}"}, {f"{where}[]"}]
        found = []
        for absent in range(1 << len(self.optional)):
            gone = {name for i, name in enumerate(self.optional) if absent >> i & 1}
            found.append({name for _, name in self.roles} - gone)
        return found

    def turns(self, record: dict) -> list[Turn]:
        if self.messages:
            where, role, text = self.messages
            found = [(self.aliases.get(_said(m.get(role)), _said(m.get(role))), _said(m.get(text))) for m in record[where]]
            # some records keep the system text beside the list
            lead = record.get("system")
            return [("system", lead), *found] if isinstance(lead, str) and lead and "system" not in dict(found) else found
        joined: dict[str, list[str]] = {}
        for role, name in self.roles:
            if name in record:
                joined.setdefault(role, []).append(_said(record[name]))
        return [(role, "\n\n".join(t for t in texts if t)) for role, texts in joined.items()]


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("turns", messages=("turns", "role", "text")),
    Layout("conversations", messages=("conversations", "from", "value"), aliases={"human": "user", "gpt": "assistant"}),
    Layout("prompt", roles=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", roles=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", roles=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def _said(value: object) -> str:
    return "" if value is None else str(value)


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all leaves of a JSON value; list positions are left out."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union({f"{path}[]"} if not value else (), *(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(shape): layout for layout in LAYOUTS for shape in layout.shapes()}
_LISTED, _SINGLE = (
    set().union(*(shape for layout in LAYOUTS for shape in layout.shapes() if bool(layout.messages) == listed)) for listed in (True, False)
)
#: Stands for the layout of a record that none of the declared ones fits.
UNKNOWN = "unknown"


def _layout_of(value: object) -> Layout | None:
    """The layout that a record's fields point to; beside a list of messages, single fields do not matter."""
    if not isinstance(value, dict):
        return None
    paths = field_paths(value)
    layout = _BY_FINGERPRINT.get(fingerprint(paths & _LISTED or paths & _SINGLE))
    if layout and layout.messages:
        listed = value[layout.messages[0]]
        return layout if isinstance(listed, list) and all(isinstance(m, dict) for m in listed) else None
    return layout


def read_record(record: str | None) -> tuple[str | None, list[Turn]]:
    """The layout's name and the (role, text) turns of a JSON record.

    Fields that no layout uses do not matter.  Text that is not JSON, and messages that are
    no objects, are of unknown layout and have no turns; null and empty text have no layout.
    """
    if not record:
        return None, []
    try:
        value = json.loads(record)
        layout = _layout_of(value)
    except (ValueError, RecursionError):
        layout = None
    return (layout.name, layout.turns(value)) if layout else (UNKNOWN, [])


def canonical_turns(record: str | None) -> list[Turn]:
    """The (role, text) turns of a JSON record; none for null or a layout that is not known."""
    return read_record(record)[1]


def escape(text: str) -> str:
    r"""Write ``<|`` as ``<\|``, with one more backslash for each that stood there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _one_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _from_one_line(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where in it the model learns: the assistant's texts."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{_one_line(role)}\n"
        said = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(said)))
        pieces += [head, said, END, "\n"]
        at += len(head) + len(said) + len(END) + 1
    return "".join(pieces), spans


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation, exactly as they were."""
    return [(_from_one_line(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


_FORMATTED = (
    StructType()
    .add("formatted", "string")
    .add("loss", ArrayType(StructType().add("start", "integer").add("end", "integer")))
    .add("layout", "string")
)


@F.pandas_udf(_FORMATTED)
def formatted_record(records: pd.Series) -> pd.DataFrame:
    """The formatted conversation of each JSON record, its loss spans in code points, and its layout."""
    read = [read_record(record) for record in records]
    made = [format_turns(turns) for _, turns in read]
    return pd.DataFrame({
        "formatted": pd.Series([text for text, _ in made], dtype=object),
        "loss": pd.Series([[{"start": a, "end": b} for a, b in spans] for _, spans in made], dtype=object),
        "layout": pd.Series([layout for layout, _ in read], dtype=object),
    })


@F.pandas_udf(struct_of(n_turns="long", turns_sha256="string", loss_chars="long", loss_sha256="string"))
def read_back(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    """What a trainer reads from formatted conversations: counts and digests of the turns and of the learned text."""
    rows = []
    for text, spans in zip(formatted, loss, strict=True):
        turns = read_turns(text)
        learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
        whole = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append([len(turns), sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest()])
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record for each conv_id from rows of ``conv_id, turn, role, text``.

    Turns stand by number, those without one last; rows that share a number stand
    by role and text, and repeated rows stay. A null role or text is empty.
    """
    empty = F.lit("")
    turn = F.struct(
        F.col("turn").isNull().alias("last"),
        F.col("turn").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("content"),
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return turns.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_records(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted``, ``loss`` and ``layout``, from the JSON text in ``record``.

    A null record gives an empty conversation without a layout.  One that no layout
    fits is empty as well, and marked by the layout ``unknown``.
    """
    made = records.withColumn("_made", formatted_record("record"))
    return made.withColumns({c: F.col(f"_made.{c}") for c in ("formatted", "loss", "layout")}).drop("_made")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and digest what reads back from it."""
    made = format_records(conversation_records(rows)).withColumn("_read", read_back("formatted", "loss"))
    return made.select("conv_id", "_read.*", F.length("formatted").cast("long").alias("formatted_chars"))
