"""Repair of conversations against all repairs there are. The conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from trendlens.llm.conversation_repair import cheapest_repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, part string"


def all_repairs(turns):
    """Every (cost, letters) that leaves a sound conversation, with at most two turns inserted in a row."""
    found = []

    def go(at, roles, cost, letters):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters))
        if not letters.endswith("II"):
            for role in "ua":
                go(at, roles + role, cost + 2, letters + "I")
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, roles, cost + 3, letters + "D")
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                go(at + 1, roles + (initial or "?"), cost + cut, letters + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + cut + 2, letters + "R")

    go(0, "", 0, "")
    return found


def best_by_text(turns):
    """The best repair by comparing (cost, letters) itself, for conversations of any length."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(at, last, inserts):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def add(letter, cost, rest):
            options.append((cost + rest[0], letter + rest[1]))

        for role in "ua":
            if inserts < 2 and (last, role) in step:
                add("I", 2, best(at, role, inserts + 1))
        if at < len(turns):
            initial, fault = turns[at]
            add("D", 3, best(at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                for letter, cost, roles in (("K", 0, [initial]), ("R", 2, "ua")):
                    for role in roles:
                        if (last, role) in step:
                            add(letter, cost + (fault == "truncated"), best(at + 1, role, 0))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def random_turns(seed: int, length: int) -> list[tuple[str, str]]:
    chance = random.Random(seed)
    return [(chance.choice("uuaas?"), chance.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(length)]


@pytest.mark.parametrize("length", range(4))
def test_repair_is_the_least_of_all_repairs(length):
    for seed in range(25):
        turns = random_turns(seed, length)
        assert cheapest_repair(turns) == min(all_repairs(turns)), turns


def test_long_conversations_are_repaired_across_blocks():
    for seed in range(60):
        turns = random_turns(seed, 15 + seed * 2)
        assert cheapest_repair(turns) == best_by_text(turns)


ROWS = [
    (1, 0, "system", "Be kind.", "x", "y"), (1, 1, "user", "Hello?", "x", "y"), (1, 4, "assistant", "Hi there", "x", "y"),
    (2, None, "user", "What now?", "x", "y"), (2, 3, "assistant", None, "x", "y"), (2, 3, "assistant", " \n", "x", "y"),
    (3, 5, None, "Who?", "x", "y"), (3, 6, "user", "Who?", "x", "y"), (3, 7, "user", "Who?", "x", "y"), (3, 8, "assistant", "Me. \t", "x", "y"),
    (None, 0, "user", "Lost.", "x", "y"), (5, 0, "", "", "x", "y"), (6, 0, "user", "long " * 50000 + "!", "x", "y"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_of_odd_conversations(spark):
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, None, 5, 6, 7, 7)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(ROWS, SCHEMA), ids).collect()}
    assert found == {
        1: (2, 0, 0, 1, 0, 1, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi there")),
        2: (0, 2, 0, 0, 1, 8, "KDDI", sha("user:What now?\nassistant:")),
        3: (0, 0, 1, 0, 2, 6, "DKDK", sha("user:Who?\nassistant:Me. \t")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Lost.\nassistant:")),
        5: (0, 1, 0, 0, 0, 3, "D", sha("")),
        6: (0, 0, 0, 0, 0, 2, "KI", sha("user:" + "long " * 50000 + "!\nassistant:")),
        7: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []
