"""Repair of damaged conversations by the cheapest edits that restore their structure.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
in pairs. A Viterbi search over these states reads the turns in order and keeps the cheapest
path to each state. The paths share a tree of backpointers whose steps count what still
refers to them. As soon as all paths go back to the same step, the edits up to it are settled
and given out, so memory holds only the turns that are still open. Paths of equal cost are
compared by all their open edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import SLICE_BYTES, narrow

BLANKS = " \t\n\x0b\x0c\r"

#: What each edit costs. A truncated turn that stays costs TRUNCATED on top.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1

#: States by the last turn that stays, what each may be followed by, and the turn that an edit can make there.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
MADE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
ENDS = ("", "a")

#: No path wins that costs this much more than another: from any state, adding an assistant turn
#: and deleting a system turn allow every continuation that another state has.
LEAD = COSTS["I"] + COSTS["D"]

EDITS = "conv_id long, seq long, edit string, turn long, fault string, old_role string, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class Step:
    """One edit, after all those that its parents hold."""

    __slots__ = ("parent", "edit", "row", "role", "later", "is_open")

    def __init__(self, parent: Step | None, edit: str, row: tuple | None, role: str | None):
        self.parent, self.edit, self.row, self.role = parent, edit, row, role
        self.later: list[Step] = []
        self.is_open = False
        if parent:
            parent.later.append(self)

    def release(self) -> None:
        """Closes this path and forgets the steps that no other path refers to."""
        self.is_open = False
        step = self
        while step.parent and not step.later and not step.is_open:
            step.parent.later.remove(step)
            step = step.parent


class Repair:
    """The cheapest edits of one conversation, ties by the least string of edit letters.

    Each state's path is (cost, rank, tail, step). Rank and tail order the paths by their edit
    letters: paths of one rank have the same letters up to their tails.
    """

    def __init__(self) -> None:
        self.root = Step(None, "", None, None)
        self.paths: dict[str, tuple] = {}
        self._settle({"": (0, 0, "", self.root, None)})

    def _settle(self, found: dict[str, tuple]) -> None:
        """Makes found the open paths, with added turns where these reach a state more cheaply.

        found: state -> (cost, rank, tail, parent, edit to make after it or None).
        """
        paths: dict[str, tuple] = {}
        least = min(path[0] for path in found.values())
        while found:
            state = min(found, key=lambda s: found[s][:3])
            cost, rank, tail, step, edit = found.pop(state)
            if cost > least + LEAD:
                break
            if edit:
                step = Step(step, *edit)
            paths[state] = (cost, rank, tail, step)
            after = MADE[state][0]
            if after not in paths:
                added = (cost + COSTS["I"], rank, tail + "I", step, ("I", None, MADE[state]))
                if after not in found or added[:3] < found[after][:3]:
                    found[after] = added
        for *_, step in paths.values():
            step.is_open = True
        for *_, step in self.paths.values():
            if all(step is not other[3] for other in paths.values()):
                step.release()
        self.paths = self._ranked(paths)

    @staticmethod
    def _ranked(paths: dict[str, tuple]) -> dict[str, tuple]:
        """The paths with small ranks and tails that order them as before."""
        places, base, n = {}, None, -1
        for rank, tail in sorted({path[1:3] for path in paths.values()}):
            if base is None or rank != base[0] or not tail.startswith(base[1]):
                base, n = (rank, tail), n + 1
            places[rank, tail] = n, tail[len(base[1]):]
        return {state: (cost, *places[rank, tail], step) for state, (cost, rank, tail, step) in paths.items()}

    def read(self, row: tuple) -> Iterator[Step]:
        """Takes the next row (turn, role, text, fault) and gives out the edits settled by it."""
        _, role, _, fault = row
        extra = TRUNCATED if fault == "truncated" else 0
        found: dict[str, tuple] = {}

        def offer(state: str, path: tuple, cost: int, edit: str, new_role: str | None) -> None:
            reached = (path[0] + cost, path[1], path[2] + edit, path[3], (edit, row, new_role))
            if state not in found or reached[:3] < found[state][:3]:
                found[state] = reached

        for state, path in self.paths.items():
            offer(state, path, COSTS["D"], "D", None)
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in FOLLOWERS[state]:
                    offer(role[:1], path, COSTS["K"] + extra, "K", role)
                offer(MADE[state][0], path, COSTS["R"] + extra, "R", MADE[state])
        self._settle(found)
        while len(self.root.later) == 1 and not self.root.is_open:
            [self.root] = self.root.later
            self.root.parent = None
            yield self.root

    def end(self) -> list[Step]:
        """The edits still open, now that no row follows."""
        step = min(self.paths[state] for state in ENDS if state in self.paths)[3]
        steps = []
        while step is not self.root:
            steps.append(step)
            step = step.parent
        return steps[::-1]


def _edits(conversation: int | None, rows: Iterable[tuple]) -> Iterator[tuple]:
    """All edits of one conversation as rows of EDITS."""
    repair, seq = Repair(), 0

    def listed(steps: Iterable[Step]) -> Iterator[tuple]:
        nonlocal seq
        for step in steps:
            seq += 1
            turn, role, text, fault = step.row or (None, None, "", None)
            yield conversation, seq, step.edit, turn, fault, role, step.role, text

    for row in rows:
        yield from listed(repair.read(row))
    yield from listed(repair.end())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns))


def _by_conversation(rows: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows without conv_id) for rows in order of conversations."""
    ahead = next(rows, None)

    def one(conversation: int | None) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conversation:
            row, ahead = ahead, next(rows, None)
            yield row[1:]

    while ahead is not None:
        yield ahead[0], one(ahead[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of some megabytes of text at most, longer rows alone."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += len(row[text_at] or "") + 100
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, schema.split(", "))])


def fault_of(text: Column, repeated: Column) -> Column:
    """blank, duplicate or truncated, the first that holds, or null.

    A text is truncated if its last character, blanks aside, isn't one of .!? marks.
    """
    said = F.rtrim(text, F.lit(BLANKS))
    return (F.when(said == "", "blank").when(repeated, "duplicate")
            .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, in order of seq.

    conversations: conv_id, turn, role, text. Turns are read in order of turn, nulls first, then
    role and text. edit is K (keep), R (other role), D (delete) or I (insert an empty turn);
    role and text are what the turn says afterwards, with a null role for deleted turns. Blank
    turns and repeats of an earlier role and text are deleted. Null roles and texts count as
    empty; rows without a conv_id make up one conversation. Conversations without rows have
    no edits. Partitions hold whole conversations in order.
    """
    turns = narrow(conversations, "conv_id", "turn", "role", "text").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = turns.withColumn("again", F.row_number().over(same) > 1)
    in_order = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again")
    schema = _arrow(EDITS)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (edit for conversation, rows in _by_conversation(_rows(batches)) for edit in _edits(conversation, rows))
        yield from _batches(edits, schema, 7)

    return in_order.select("conv_id", "turn", "role", "text", fault_of(F.col("text"), F.col("again")).alias("fault")) \
        .mapInArrow(repaired, EDITS)


def _summary(conversation: int | None, edits: Iterator[tuple]) -> tuple:
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = distinct = 0
    first = last = before = None
    letters, digest, is_first = [], hashlib.sha256(), True
    for _, edit, turn, fault, old_role, role, text in edits:
        letters.append(edit)
        cost += COSTS[edit]
        if edit != "I":
            if fault:
                counts[fault] += 1
                cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
        if edit != "D":
            digest.update(f"{'' if is_first else chr(10)}{role}:{text}".encode())
            is_first = False
    gaps = 0 if first is None else last - first + 1 - distinct
    return conversation, gaps, *counts.values(), illegal, cost, "".join(letters), digest.hexdigest()


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults before the repair, the edits' cost and letters, and a digest of the result.

    edits: as repair_conversations gives them, in their order. gaps counts the numbers missing
    between the first and last turn; illegal counts neighbours other than system and user, user
    and assistant, assistant and user.
    """
    schema = _arrow(SUMMARY)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_summary(*one) for one in _by_conversation(_rows(batches))), schema, 7)

    return edits.mapInArrow(summed, SUMMARY)
