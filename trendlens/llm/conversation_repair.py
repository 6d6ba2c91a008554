"""Repair of damaged conversations at the least cost.

A sound conversation is empty or an optional system turn followed by pairs of a user and an assistant
turn. Turns can be kept (K), deleted (D, cost 3) or given the role that fits (R, cost 2), and empty
turns can be inserted (I, cost 2). Turns that are blank or repeat an earlier one must go; a turn that
breaks off costs 1 if it stays. Of the cheapest repairs, the one whose letters come first in ASCII
order is taken.

Every repair is one integer: its high digits are the cost, its low digits the letters from the first
on, padded with zeros at the end. So the smallest integer is the wanted repair, and a shortest-path
search over (turn, roles so far) needs nothing but min(). The search runs from the last turn to the
first. After each block of turns the letters are written down and cleared, since two repairs of equal
cost always differ within the block where they part. That keeps the integers short in conversations
of any length.

Turns are ordered by turn number (nulls first), then role and text. A null role or text counts as one
space, and turns without a conv_id form one conversation. A conversation's turns pass through one task
as a stream, because its digest needs them in order; only its letters are held in memory. Other columns
of the input are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"
#: Letters of the edits by their digit; 0 ends a repair.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DELETE_COST, CHANGE_COST, CUT_COST = 3, 2, 1
#: State after each role that may follow: nothing yet, a system turn, an open user turn, a closed pair.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed turn gets in each state, and the state after it.
FITTING = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Turns in a block, and bits of its letters: at most two turns are inserted before each turn, and two at the end.
BLOCK = 16
BITS = 3 * (3 * BLOCK + 2)

BATCH_ROWS = 256

PLAN = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                  ("audit", pa.string())])
TURN = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _with(letter: int, cost: int, rest: int) -> int:
    """The repair that starts with an edit and goes on as `rest`."""
    letters = rest & ((1 << BITS) - 1)
    return ((rest >> BITS) + cost) << BITS | letter << (BITS - 3) | letters >> 3


def _with_inserts(best: list[int]) -> list[int]:
    """The best repair from each state when up to two turns may be inserted first."""
    for _ in range(2):
        best = [min(best[q], _with(INSERT, CHANGE_COST, best[FITTING[q][1]])) for q in range(4)]
    return best


def _before(turn: tuple[str, str], best: list[int]) -> list[int]:
    """The best repair from each state when `turn`, an (initial, fault) pair, comes first."""
    initial, fault = turn
    options = [[_with(DELETE, DELETE_COST, rest)] for rest in best]
    if fault not in ("blank", "duplicate"):
        cut = CUT_COST if fault == "truncated" else 0
        for q, found in enumerate(options):
            found.append(_with(REROLE, CHANGE_COST + cut, best[FITTING[q][1]]))
            if initial in AFTER[q]:
                found.append(_with(KEEP, cut, best[AFTER[q][initial]]))
    return _with_inserts([min(found) for found in options])


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation of (role initial, fault) turns."""
    # Only a system turn or an open user turn can't be the end: two turns or one are then inserted.
    best = [0, _with(INSERT, CHANGE_COST, _with(INSERT, CHANGE_COST, 0)), _with(INSERT, CHANGE_COST, 0), 0]
    blocks = []
    for end in range(len(turns), 0, -BLOCK):
        block = turns[max(0, end - BLOCK):end]
        for turn in reversed(block):
            best = _before(turn, best)
        blocks.append((block, best))
        if end > BLOCK:
            best = [repair >> BITS << BITS for repair in best]
    cost, state, audit = best[0] >> BITS, 0, []
    for block, repairs in reversed(blocks):
        letters, rows = repairs[state], iter(block)
        for at in range(BITS - 3, -1, -3):
            letter = letters >> at & 7
            if not letter:
                break
            audit.append(LETTERS[letter])
            initial = next(rows)[0] if letter != INSERT else ""
            if letter != DELETE:
                state = AFTER[state][initial] if letter == KEEP else FITTING[state][1]
    return cost, "".join(audit)


def _filled(turns: DataFrame) -> DataFrame:
    """The columns that count, with one space for a null role or text."""
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _fault(text: Column, seen: Column) -> Column:
    """A turn's first fault: blank, duplicate, truncated, or none."""
    end = F.rtrim(text, F.lit(WHITE_SPACE))
    return (F.when(end == "", "blank").when(seen, "duplicate")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _packed(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size."""
    for some in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of PLAN for each conversation of sorted (conv_id, turn, initial, fault) rows."""
    shared: dict[tuple[str, str], tuple[str, str]] = {}

    def plan(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        turns, first, last, distinct = [], 0, None, 0
        for _, number, *turn in rows:
            if number is not None and number != last:
                first, last, distinct = number if last is None else first, number, distinct + 1
            turns.append(shared.setdefault(tuple(turn), tuple(turn)))
        gaps = last - first + 1 - distinct if distinct else 0
        faults = Counter(fault for _, fault in turns)
        illegal = sum(one + two not in ("su", "ua", "au") for (one, _), (two, _) in pairwise(turns))
        return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_repair(turns)

    return _packed((plan(*run) for run in groupby(_rows(batches), itemgetter(0))), PLAN)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of (conv_id, turn, role, text) rows.

    Returns conv_id; gaps, the turn numbers missing between the first and the last; the numbers of blank,
    duplicate and truncated turns; illegal, the neighbours whose roles can't follow each other; cost and
    audit, the letters of the repair.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    marked = _filled(turns).repartition("conv_id").withColumn("fault", _fault(F.col("text"), seen))
    light = marked.sortWithinPartitions("conv_id", *_in_order()).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return light.mapInArrow(_plans, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's repair, whose letters are the text of its first row, to the rows after it."""
    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, _, audit = next(rows)
        state = 0
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(rows)[1:]
            if letter == "D":
                continue
            if letter == "K":
                state = AFTER[state][role[0]]
            else:
                role, state = FITTING[state]
            yield conv_id, role, text

    runs = groupby(_rows(batches), itemgetter(0))
    return _packed((turn for _, rows in runs for turn in repair(rows)), TURN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The (conv_id, role, text) rows of all conversations after the repairs that `plans` holds.

    Rows of one conversation lie together and in order.
    """
    none = F.lit(None)
    letters = plans.select("conv_id", F.lit(0).alias("part"), none.cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = letters.unionByName(_filled(turns).withColumn("part", F.lit(1))).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "part", *_in_order()).select("conv_id", "role", "text")
    return ordered.mapInArrow(_repaired, "conv_id long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        found, join = hashlib.sha256(), ""
        for _, role, text in rows:
            found.update(f"{join}{role}:{text}".encode())
            join = "\n"
        return conv_id, found.hexdigest()

    return _packed((digest(*run) for run in groupby(_rows(batches), itemgetter(0))), DIGEST)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, for the result of `repaired_turns`."""
    return repaired.mapInArrow(_digests, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan and the repaired text's digest of every conv_id in `conversations`.

    Conversations without turns have zeros, no letters and the digest of an empty text.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    plans = repair_plans(turns).checkpoint()
    digests = conversation_digests(repaired_turns(turns, plans))
    found = plans.unionByName(digests, allowMissingColumns=True).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    counts = [F.coalesce(F.max(name), F.lit(0)).alias(name) for name in PLAN.names[1:-1]]
    return found.groupBy("conv_id").agg(
        *counts, F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
