"""Chat records of any known layout as training texts with a loss mask.

Records come as JSON. The set of their nested field paths is hashed to a
fingerprint, which selects a declarative mapping to canonical turns; adding a
layout means adding a mapping, not code. The turns are then written in one
template that can be read back exactly, whatever the texts contain.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"
#: What marks turns in the template, and the escape sign itself.
CONTROL = r"(\\|###|</turn>)"
_PIECE = re.compile(r"### ((?:\\.|[^\\:])*):\n((?:\\.|[^\\])*?)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    ``turns`` is the path of the list of turns ("" if the record is one turn),
    ``role`` and ``text`` are the fields of each. Layouts without roles name
    the text fields in ``fixed``, as (role, fields joined by a blank line).
    ``names`` renames roles; ``order`` is a field that numbers the turns.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    order: str = ""
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> frozenset[str]:
        head = f"{self.turns}[]." if self.turns else ""
        own = {head + x for x in (self.role, self.text, self.order) if x}
        return frozenset(own | {x for _, fields in self.fixed for x in fields})


LAYOUTS = (
    Layout("turn row", role="role", text="text", order="turn"),
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("exchanges", turns="conversations", role="from", text="value",
           names=(("human", "user"), ("gpt", "assistant"))),
    Layout("instruction with input", fixed=(("user", ("instruction", "input")),
                                            ("assistant", ("output",)))),
    Layout("instruction", fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("prompt and response", fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt and completion", fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question and answer", fixed=(("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields of a parsed record; list items share one path."""
    if isinstance(value, dict):
        for key, x in value.items():
            yield from field_paths(x, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for x in value:
            yield from field_paths(x, f"{path}[]")
    elif path:
        yield path


def fingerprint(record: object) -> str:
    """Equal for records with the same nested fields, in any order."""
    return hashlib.sha256("\n".join(sorted(set(field_paths(record)))).encode()).hexdigest()[:16]


def _choose(record: object, layouts: tuple[Layout, ...]) -> Layout | None:
    """The layout with most fields among those whose fields the record has."""
    paths = set(field_paths(record))
    return max((x for x in layouts if x.paths() <= paths), key=lambda x: len(x.paths()), default=None)


def _turns(record: dict, layout: Layout) -> Iterator[tuple[int | None, str | None, str | None]]:
    if layout.fixed:
        for i, (role, fields) in enumerate(layout.fixed):
            yield i, role, "\n\n".join(str(record[x]) for x in fields if record[x] not in (None, ""))
        return
    names = dict(layout.names)
    for i, turn in enumerate(record[layout.turns] if layout.turns else [record]):
        role = turn.get(layout.role)
        yield turn.get(layout.order) if layout.order else i, names.get(role, role), turn.get(layout.text)


def _plain(value: object) -> str:
    """A role or text as a string; anything but a single value is an error."""
    if isinstance(value, (dict, list)):
        raise TypeError("a turn holds a nested value")
    return "" if value is None else str(value)


def _sound_turns(record: dict, layout: Layout) -> list[tuple[int | None, str, str]] | None:
    """All turns of a record; None if one of them is no turn."""
    try:
        return [(None if turn is None else int(turn), _plain(role), _plain(text))
                for turn, role, text in _turns(record, layout)]
    except (AttributeError, KeyError, OverflowError, TypeError, ValueError):
        return None


def canonical_turns(records: DataFrame, key: str, record: str = "record",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of JSON records of mixed layouts.

    Returns ``key``, ``turn`` (its number within the record), ``role``,
    ``text`` and ``layout``. A null text or role becomes empty, a number its digits. A
    record that is no JSON object, has an unknown layout or holds something that is
    no turn gives one row with a null
    ``layout`` and the record as its text, so that nothing is lost unseen.
    """
    def convert(batches):
        chosen: dict[str, Layout | None] = {}
        for pdf in batches:
            out = []
            for k, raw in zip(pdf["key"], pdf["record"], strict=True):
                try:
                    parsed = json.loads(raw or "")
                except ValueError:
                    parsed = None
                mark = fingerprint(parsed)
                if mark not in chosen:
                    chosen[mark] = _choose(parsed, layouts) if isinstance(parsed, dict) else None
                layout = chosen[mark]
                turns = None if layout is None else _sound_turns(parsed, layout)
                if turns is None:
                    out.append((k, None, "", raw or "", None))
                else:
                    out.extend((k, *turn, layout.name) for turn in turns)
            yield pd.DataFrame(out, columns=["key", "turn", "role", "text", "layout"]).astype(
                {"key": "Int64", "turn": "Int64"})

    chosen = records.select(F.col(f"`{key}`").cast("long").alias("key"),
                            F.col(f"`{record}`").alias("record"))
    return chosen.mapInPandas(
        convert, "key long, turn long, role string, text string, layout string"
    ).withColumnRenamed("key", key)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, each turn in the template.

    Control strings inside roles and texts are escaped with a backslash; a
    conversation is the plain concatenation of its turns."""
    def escaped(column: str, control: str):
        return F.regexp_replace(F.coalesce(column, F.lit("")), control, r"\\$1")

    return turns.withColumn("formatted", F.concat(
        F.lit(START), escaped("role", r"(\\|###|</turn>|:)"), F.lit(":\n"),
        escaped("text", CONTROL), F.lit(END)))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = _PIECE.fullmatch(formatted).groups()
    return _ESCAPED.sub(r"\1", role), _ESCAPED.sub(r"\1", text)


class _Digest:
    """What one conversation holds when it is read back, turn after turn."""

    def __init__(self, key: int | None) -> None:
        self.key, self.turns, self.loss, self.chars = key, 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        role, text = read_turn(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        if role == "assistant":
            self.loss += len(text)
            self.learned.update(text.encode())

    def row(self) -> tuple:
        return (self.key, self.turns, self.all.hexdigest(), self.loss, self.learned.hexdigest(),
                self.chars)


def read_back(formatted: DataFrame, key: str) -> DataFrame:
    """Digest each formatted conversation: its turns and what its loss mask covers.

    Turns stream through in order, so a conversation of any length takes no
    more memory than one batch of rows."""
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches):
        current, out = None, []
        for pdf in batches:
            for k, text in zip(pdf["key"], pdf["formatted"], strict=True):
                k = None if pd.isna(k) else int(k)
                if current is None or current.key != k:
                    if current is not None:
                        out.append(current.row())
                    current = _Digest(k)
                current.add(text)
            if len(out) > 5000:
                yield pd.DataFrame(out, columns=names).astype({"key": "Int64"})
                out = []
        if current is not None:
            out.append(current.row())
        yield pd.DataFrame(out, columns=names).astype({"key": "Int64"})

    parts = int(formatted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (formatted.select(F.col(f"`{key}`").alias("key"), "turn", "role", "text", "formatted")
               .repartition(parts, "key").sortWithinPartitions("key", "turn", "role", "text"))
    return ordered.select("key", "formatted").mapInPandas(
        digest, "key long, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long").withColumnRenamed("key", key)


def format_conversations(turn_rows: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn and read them back.

    Rows without a turn number come first; rows that repeat a turn are kept."""
    record = F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(turn_rows.select("conv_id", record.alias("record")), "conv_id")
    return read_back(format_turns(turns), "conv_id")
