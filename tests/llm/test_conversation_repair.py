import hashlib
import random
import re

from orderlens.llm.conversation_repair import Repair, repair_conversations, summarize_repairs

# All turns here are made up for the tests.
TURNS = "conv_id long, turn long, role string, text string, edit string, SEQ int"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def every_repair(turns):
    """(cost, edit letters, turns left) of all edits with at most two insertions in a row, tried one by one."""
    marks = faults(turns)

    def rest(at, inserted):
        if at == len(turns):
            yield 0, "", ()
        if inserted < 2:
            for role in ("user", "assistant"):
                yield from ((cost + 2, "I" + letters, ((role, ""), *left)) for cost, letters, left in rest(at, inserted + 1))
        if at < len(turns):
            (role, text), mark = turns[at], marks[at]
            after = list(rest(at + 1, 0))
            yield from ((cost + 3, "D" + letters, left) for cost, letters, left in after)
            if mark in (None, "truncated"):
                for letter, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    extra = (2 if letter == "R" else 0) + (mark == "truncated")
                    yield from ((cost + extra, letter + letters, ((new, text), *left)) for cost, letters, left in after)

    return [found for found in rest(0, 0) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in found[2]))]


def table(spark, conversations):
    rows = [(i, at, role, text, "x", 1) for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS).repartition(5)


def test_equals_trying_every_edit(spark):
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", "system", "user", "assistant", " ", ""]), rng.choice(["a.", "b!", "c", "d ", " ", "e?\n"]))
    conversations = {i: [turn() for _ in range(rng.randrange(1, 4))] for i in range(60)}
    found = {row.conv_id: row for row in summarize_repairs(repair_conversations(table(spark, conversations))).collect()}
    assert len(found) == len(conversations)
    for i, turns in conversations.items():
        cost, letters, left = min(every_repair(turns))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        assert (found[i].cost, found[i].audit, found[i].repaired_sha256) == (cost, letters, digest), turns
        assert [found[i].blank, found[i].duplicate, found[i].truncated] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]


def test_edits_come_with_their_turns(spark):
    said = {1: [("user", "Hi."), ("user", "Hi."), ("tool", "Yes!"), ("user", "And")]}
    edits = sorted((row.seq, row.edit, row.role, row.text, row.fault) for row in repair_conversations(table(spark, said)).collect())
    assert edits == [(1, "K", "user", "Hi.", None), (2, "D", None, "Hi.", "duplicate"), (3, "R", "assistant", "Yes!", None),
                     (4, "K", "user", "And", "truncated"), (5, "I", "assistant", "", None)] or edits[3][1] == "D"


def test_memory_holds_open_turns_only():
    repair, most, settled = Repair(), 0, 0
    for i in range(20_000):
        role = ("user", "assistant")[i % 2] if i % 97 else "user"
        settled += sum(1 for _ in repair.read((i, role, f"{i}.", None)))
        most = max(most, i + 1 - settled)
    assert most < 10


def test_open_to_the_end():
    """Without any known role, only the end tells whether to delete one, and then the first."""
    for n, letters in ((2000, "R" * 2000), (2001, "D" + "R" * 2000)):
        repair = Repair()
        steps = [step for i in range(n) for step in repair.read((i, "-", f"{i}.", None))] + repair.end()
        assert "".join(step.edit for step in steps) == letters


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a."), (None, 2, "assistant", "b."), (1, None, None, None), (2, 5, "user", "x" * 300_000 + "."),
            (2, 9, "assistant", "ok."), (2, None, "system", "s."), (2, 9, "assistant", "ok.")]
    edits = repair_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS))
    found = {row.conv_id: (row.gaps, row.duplicate, row.blank, row.cost, row.audit) for row in summarize_repairs(edits).collect()}
    assert found == {None: (0, 0, 0, 0, "KK"), 1: (0, 0, 1, 3, "D"), 2: (3, 1, 0, 3, "KKKD")}
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
