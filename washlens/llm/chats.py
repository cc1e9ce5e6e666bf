"""Chat records of many layouts, brought into one form and written for training.

A record is a JSON object. Its fingerprint is a hash of the nested field paths it has, as far as some
layout knows them, and selects the mapping that turns it into turns. The template then writes the
turns into one text and marks which parts a model should learn to say.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Messages:
    """A layout with one object per turn; ``names`` translates its roles."""

    turns: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    def field_sets(self) -> Iterator[tuple[str, ...]]:
        yield (f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}")

    def read(self, record: dict) -> list[tuple[str, str]]:
        names = dict(self.names)
        pairs = [(m.get(self.role), m.get(self.text)) for m in record[self.turns] if isinstance(m, dict)]
        return [(names.get(role, written(role)), written(text)) for role, text in pairs]


@dataclass(frozen=True)
class Fields:
    """A layout with one field per part of a turn, in order. Neighbours of one role share a turn."""

    needed: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def field_sets(self) -> Iterator[tuple[str, ...]]:
        always = [path for path, _ in self.needed if path not in self.optional]
        for extra in chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1)):
            yield (*always, *extra)

    def read(self, record: dict) -> list[tuple[str, str]]:
        turns: list[tuple[str, str]] = []
        for path, role in self.needed:
            text = written(record.get(path))
            if turns and turns[-1][0] == role:
                turns[-1] = (role, "\n\n".join(t for t in (turns[-1][1], text) if t))
            elif path in record:
                turns.append((role, text))
        return turns


#: Common layouts of chat and instruction data.
LAYOUTS: dict[str, Messages | Fields] = {
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    "instruction": Fields((("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), ("system", "input")),
    "prompt and response": Fields((("system", "system"), ("prompt", "user"), ("response", "assistant")), ("system",)),
    "prompt and completion": Fields((("prompt", "user"), ("completion", "assistant"))),
    "question": Fields((("context", "user"), ("question", "user"), ("answer", "assistant")), ("context",)),
}


def written(value: object) -> str:
    """A field's value as text; null is empty."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(record: object, path: str = "") -> set[str]:
    """The record's fields with all their parents, such as ``messages[].role``."""
    if isinstance(record, dict):
        return set().union(*(field_paths(value, f"{path}.{name}" if path else name) for name, value in record.items()))
    if isinstance(record, list):
        return set().union(*(field_paths(value, f"{path}[]") for value in record))
    return {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)))


KNOWN = {path for layout in LAYOUTS.values() for fields in layout.field_sets() for path in fields}
BY_FINGERPRINT = {fingerprint(fields): name for name, layout in LAYOUTS.items() for fields in layout.field_sets()}


def turns_of(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """The name of a record's layout and its turns; None and no turns if it has no known layout."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return None, []
    name = BY_FINGERPRINT.get(fingerprint(field_paths(parsed) & KNOWN)) if isinstance(parsed, dict) else None
    return name, LAYOUTS[name].read(parsed) if name else []


#: A turn is written as TURN, role, SAYS, text, END.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the opening bracket of a control string, of this template and of common others.
CONTROL = r"(?:/?s>|/?INST\]|/?SYS>>|\|[^<\[|]*\|>)"
TO_ESCAPE = re.compile(rf"([<\[]\\*)(?={CONTROL})")
ESCAPED = re.compile(rf"([<\[]\\*)\\(?={CONTROL})")
PARTS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """The text with one more backslash after the bracket that opens a control string."""
    return TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The turns as one text, and the spans (code points) of what the assistant says in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        said = escape(text)
        head = f"{TURN}{escape(role)}{SAYS}"
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(said)))
        parts.append(f"{head}{said}{END}")
        at += len(parts[-1])
    return "".join(parts), spans


def chat_records(turns: DataFrame) -> DataFrame:
    """``conv_id, record``: each conversation's rows (``conv_id, turn, role, text``) as one JSON record.

    Rows stand by turn, null turns first; rows of one turn by role and text. A conversation becomes
    one value, as training needs it. Null roles and texts are empty.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    rows = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content"))).alias("rows"))
    messages = F.transform("rows", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame) -> DataFrame:
    """``conv_id, layout, formatted, loss``: each record written in the template.

    ``loss`` lists the spans that a model is trained on: what the assistant says, without marks.
    Control strings inside texts are escaped, so none of them can end a turn. Records that are null,
    broken or of an unknown layout have a null ``layout`` and an empty text. Repeated rows are
    formatted each time. An empty table gives an empty one.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [turns_of(record) for record in batch["record"]]
            texts = [format_turns(turns) for _, turns in read]
            loss = [[{"start": a, "end": b} for a, b in spans] for _, spans in texts]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "layout": [name for name, _ in read], "formatted": [t for t, _ in texts], "loss": loss})

    return records.select("conv_id", "record").mapInPandas(formatted, "conv_id long, layout string, formatted string, loss array<struct<start: int, end: int>>")


def read_chats(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned``: the turns read back from formatted texts, and all text under the loss mask."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [[{"role": unescape(role), "text": unescape(text)} for role, text in PARTS.findall(t)] for t in batch["formatted"]]
            learned = ["".join(unescape(t[s["start"] : s["end"]]) for s in spans) for t, spans in zip(batch["formatted"], batch["loss"])]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "turns": turns, "learned": learned, "formatted_chars": batch["formatted"].map(len)})

    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        read, "conv_id long, turns array<struct<role: string, text: string>>, learned string, formatted_chars long"
    )


def chat_digests(read: DataFrame) -> DataFrame:
    """Counts and digests of what ``read_chats`` returns, one row per conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
