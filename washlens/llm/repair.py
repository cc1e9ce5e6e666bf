"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

The cheapest edits that make a conversation well-formed are found turn by turn. For each role that
could have spoken last, the best list of edits so far is kept. These lists share their beginnings: an
edit is a node linked to the one before it, with links 1, 2, 4, ... edits back and a rolling hash of
the whole list. So two lists of equal cost are compared by a search for their longest common
beginning, without writing them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each edit costs. Kept and re-roled turns that were cut off cost one more.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
CUT_OFF = 1
#: White space around a text.
BLANKS = " \t\n\x0b\x0c\r"
#: Initials of neighbouring roles that may follow each other.
LEGAL = {"su", "ua", "au"}
#: Who speaks next, by who spoke last ("" at the start). A system turn may only come first.
NEXT = {"": "user", "s": "user", "a": "user", "u": "assistant"}
PRIME, BASE = (1 << 61) - 1, 911_382_323


class Edit:
    """The last of a list of edits."""

    __slots__ = ("before", "letter", "length", "hash")

    def __init__(self, last: Edit | None, letter: str):
        self.letter = letter
        self.length = last.length + 1 if last else 0
        self.hash = (last.hash * BASE + ord(letter)) % PRIME if last else 0
        self.before = [last] if last else []
        while self.before and len(self.before[-1].before) >= len(self.before):
            self.before.append(self.before[-1].before[len(self.before) - 1])

    def cut(self, length: int) -> Edit:
        """The list's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.before[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        out, node = [], self
        while node.before:
            out.append(node.letter)
            node = node.before[0]
        return "".join(reversed(out))


def same(a: Edit, b: Edit) -> bool:
    """Whether two lists of one length are equal, letter by letter up to the node that they share."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.before[0], b.before[0]
    return True


def precedes(a: Edit, b: Edit) -> bool:
    """Whether list ``a`` comes before ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.cut(length), b.cut(length)
    if x.hash == y.hash:
        return a.length < b.length if same(x, y) else a.letters() < b.letters()
    for k in reversed(range(len(x.before))):
        # After a step, nodes have fewer links.
        if k < len(x.before) and x.before[k].hash != y.before[k].hash:
            x, y = x.before[k], y.before[k]
    # The lists part here, unless different beginnings have the same hash.
    return x.letter < y.letter if same(x.before[0], y.before[0]) else a.letters() < b.letters()


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].strip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(turns: list[tuple[str, str]], found: list[str]) -> tuple[int, str]:
    """The cost and initials of the edits that give an optional system turn and then pairs of user and assistant.

    Of equally cheap lists, the first in ASCII order.
    """
    best: dict[str, tuple[int, Edit]] = {"": (0, Edit(None, ""))}

    def offer(table: dict[str, tuple[int, Edit]], last: str, cost: int, edits: Edit) -> None:
        held = table.get(last)
        if held is None or cost < held[0] or (cost == held[0] and precedes(edits, held[1])):
            table[last] = cost, edits

    def insert(table: dict[str, tuple[int, Edit]]) -> None:
        # From the cheapest on, so that every list is final before others grow from it.
        done: set[str] = set()
        while left := table.keys() - done:
            last = min(left, key=lambda state: table[state][0])
            done.add(last)
            cost, edits = table[last]
            offer(table, NEXT[last][0], cost + INSERT, Edit(edits, "I"))

    insert(best)
    for (role, _), fault in zip(turns, found):
        after: dict[str, tuple[int, Edit]] = {}
        for last, (cost, edits) in best.items():
            offer(after, last, cost + DELETE, Edit(edits, "D"))
            if fault in ("blank", "duplicate"):
                continue
            cost += CUT_OFF if fault else 0
            follows = NEXT[last][0]
            if role[:1] == follows or (role[:1] == "s" and not last):
                offer(after, role[:1], cost + KEEP, Edit(edits, "K"))
            offer(after, follows, cost + REROLE, Edit(edits, "R"))
        insert(after)
        best = after
    final: dict[str, tuple[int, Edit]] = {}
    for last in best.keys() & {"", "a"}:
        offer(final, "", *best[last])
    return final[""][0], final[""][1].letters()


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The repaired conversation."""
    out: list[tuple[str, str]] = []
    rest = iter(turns)
    for letter in letters:
        last = out[-1][0][:1] if out else ""
        role, text = (NEXT[last], "") if letter == "I" else next(rest)
        if letter != "D":
            out.append((NEXT[last] if letter == "R" else role, text))
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cheapest edits that repair it and the repaired turns.

    Takes ``conv_id, turn, role, text``. ``gaps`` counts missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours whose
    roles can't follow each other. ``audit`` has one letter per edit (Keep, Rerole, Delete, Insert),
    ``cost`` is what they cost together and ``repaired`` lists the resulting turns.

    Turns stand by number, null ones first, and then by role and text. Null roles and texts count as
    one space, so such texts are blank. Each conversation is one value, as in its output. Repeated
    rows are duplicates. An empty table gives an empty one.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, listed in zip(batch["conv_id"], batch["turns"]):
                said = [(t["role"], t["text"]) for t in listed]
                numbers = {t["turn"] for t in listed} - {None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                found = faults(said)
                cost, letters = cheapest_edits(said, found)
                illegal = sum(a[:1] + b[:1] not in LEGAL for (a, _), (b, _) in zip(said, said[1:]))
                result = [{"role": role, "text": text} for role, text in apply_edits(said, letters)]
                out.append((conv_id, gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, result))
            yield pd.DataFrame(out, columns=columns)

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    return rows.mapInPandas(repaired, schema)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """What ``repair_conversations`` returns, with a digest instead of the repaired turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")
