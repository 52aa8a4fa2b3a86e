"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A conversation should have turns of a user and the assistant's answer, perhaps after one system message. Its messages
are parsed by that grammar with every edit that could mend it at once: the parser keeps one stack for each way to go on, and stacks share
what lies below their tops. Of equal stacks only the cheapest stays, so a message costs the same work however
long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE = " \t\n\v\f\r"
SPEAKERS = ("user", "assistant")
#: Where the parser goes from a state by a role's initial. A question and its answer become part of ``turns`` at once.
SHIFTS = {("start", "s"): "system", ("start", "u"): "asked", ("system", "u"): "asked", ("turns", "u"): "asked", ("asked", "a"): "turns"}
START = ("start", None)
DELETE, REROLE, INSERT, UNFINISHED = 4, 3, 3, 3
LEGAL_PAIRS = {"su", "ua", "au"}
#: Edits that a path keeps as text before they are put away.
RECENT = 4096


def shift(stack: tuple, initial: str) -> tuple | None:
    """The stack after a message of this role, or None where the grammar has none."""
    state, below = stack
    to = SHIFTS.get((state, initial))
    if to == "turns":
        return below if below[0] == "turns" else (to, below)
    return to and (to, stack)


class Path(NamedTuple):
    """The cheapest edits that lead to a stack; paths compare by the first three fields."""

    cost: int
    rank: int  # order of the edits put away, among all paths
    edits: str
    older: tuple | None
    written: Any


class Repair:
    """Edits of one conversation, message by message; ``write`` adds a message to what a path has written."""

    def __init__(self, write):
        self.write = write
        self.tops = {START: Path(0, 0, "", None, None)}
        self._insert()

    def add(self, role: str, text: str, rejected: bool, unfinished: bool) -> None:
        """Keep, rerole or delete one message; a rejected one can only be deleted."""
        best: dict[tuple, tuple] = {}
        more = UNFINISHED * unfinished
        for stack, path in self.tops.items():
            options = [(stack, DELETE, "D", None)]
            if not rejected:
                options.append((shift(stack, role[:1]), more, "K", role))
                options.extend((shift(stack, r[0]), REROLE + more, "R", r) for r in SPEAKERS)
            for to, cost, edit, speaker in options:
                order = (path.cost + cost, path.rank, path.edits + edit)
                if to and (to not in best or order < best[to][0]):
                    best[to] = order, path, speaker
        self.tops = {
            to: Path(*order, path.older, self.write(path.written, speaker, text) if speaker is not None else path.written)
            for to, (order, path, speaker) in best.items()
        }
        if any(len(p.edits) > RECENT for p in self.tops.values()):
            self._put_away()
        self._insert()

    def _put_away(self) -> None:
        """Replace edits by their rank. All end with a message's edit here, so none begins another, and later edits can't change the order."""
        ranks = {e: i for i, e in enumerate(sorted({(p.rank, p.edits) for p in self.tops.values()}))}
        self.tops = {s: Path(p.cost, ranks[p.rank, p.edits], "", (p.older, p.edits), p.written) for s, p in self.tops.items()}

    def _insert(self) -> None:
        """Try empty messages after each stack; a second question and answer would only cost more."""
        grow = list(self.tops)
        while grow:
            stack = grow.pop()
            path = self.tops[stack]
            for r in SPEAKERS:
                to, order = shift(stack, r[0]), (path.cost + INSERT, path.rank, path.edits + "I")
                if to and (to not in self.tops or order < self.tops[to][:3]):
                    self.tops[to] = Path(*order, path.older, self.write(path.written, r, ""))
                    grow.append(to)

    def result(self) -> tuple[int, str, Any]:
        """Cost, edits and what was written on the cheapest path to a whole conversation."""
        best = min((p for s, p in self.tops.items() if s[0] in ("start", "turns")), key=lambda p: p[:3])
        parts, older = [best.edits], best.older
        while older:
            older, edits = older
            parts.append(edits)
        return best.cost, "".join(reversed(parts)), best.written


def _digest(written, role: str, text: str):
    after = written.copy() if written else hashlib.sha256()
    after.update(f"{chr(10) if written else ''}{role}:{text}".encode())
    return after


def _linked(written, role: str, text: str):
    return (written, role, text)


def _messages(written) -> list[dict]:
    found = []
    while written:
        written, role, text = written
        found.append({"role": role, "text": text})
    return found[::-1]


class Conversation:
    """One conversation's counts and repair, from its messages in order."""

    def __init__(self, digests: bool):
        self.repair = Repair(_digest if digests else _linked)
        self.finish = (lambda w: (w or hashlib.sha256()).hexdigest()) if digests else _messages
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, blank: bool, again: bool, unfinished: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.illegal += self.before is not None and self.before + role[:1] not in LEGAL_PAIRS
        self.before = role[:1]
        self.blank += blank
        self.duplicate += again and not blank
        rejected = blank or again
        self.truncated += unfinished and not rejected
        self.repair.add(role, text, rejected, unfinished)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        cost, edits, written = self.repair.result()
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, edits, self.finish(written)


def _repair(schema: pa.Schema, digests: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, current, done = None, None, []

        def take() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                for key, message, *fields in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if current is None or key != conv:
                        if current:
                            done.append((conv, *current.row()))
                        conv, current = key, Conversation(digests)
                    if message:
                        current.add(*fields)
                if len(done) > 500:
                    yield take()
        if current:
            done.append((conv, *current.row()))
            yield take()

    return run


def repair_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    conversations: DataFrame | None = None, digests: bool = False,
) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits that mend it, and the repaired messages.

    Columns: ``conv_col``, gaps (missing turn numbers), blank, duplicate and truncated (messages by their first fault),
    illegal (neighbours whose roles can't follow each other), cost, audit, repaired. The audit has an initial for each edit: Keep, Rerole,
    Delete or Insert; of equally cheap ones it is the least. ``repaired`` lists role and text; with ``digests`` it is the
    SHA-256 digest of ``role:text`` lines instead, and a conversation of any length then needs little memory.

    Messages are taken by turn, null ones first, ties by role and text. A null role or text is one space, and messages with a null conversation are one
    conversation. Repeated rows are duplicates. ``conversations`` names more conversations, which may have no message left; these get
    zeros, an empty audit and nothing repaired. Without any rows there is no result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(" "))
    rows = messages.select(
        F.col(conv_col).alias("conv"), F.lit(True).alias("message"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"),
    )
    if conversations is not None:
        names = conversations.select(F.col(conv_col).alias("conv")).distinct()
        rows = rows.unionByName(names.withColumn("message", F.lit(False)), allowMissingColumns=True)

    def last_sign(c: Column) -> Column:
        return F.right(F.rtrim(c, F.lit(WHITE)), F.lit(1))

    # one shuffle by conversation serves both the search for repeats and the repair
    same = Window.partitionBy("conv", "message", "role", "text").orderBy("turn")
    judged = rows.repartition("conv").select(
        "*", (last_sign(F.col("text")) == "").alias("blank"), (F.row_number().over(same) > 1).alias("again"),
        (~last_sign(F.col("text")).isin(".", "!", "?")).alias("unfinished"),
    )
    ordered = judged.sortWithinPartitions("conv", "message", "turn", "role", "text", "again")
    repaired = "string" if digests else "array<struct<role: string, text: string>>"
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired"
    schema = StructType([rows.schema["conv"], *StructType.fromDDL(f"{counts} {repaired}")])
    return ordered.mapInArrow(_repair(to_arrow_schema(schema), digests), schema).withColumnRenamed("conv", conv_col)
