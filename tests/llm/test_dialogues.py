"""Conversation repair against all possible edits. All turns are made up for the tests."""

import itertools
import random
import re

from deskpulse.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, cost string"  # the last column is named like a result
NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def cheapest(letters: str, faults: str) -> tuple[int, str]:
    """Try every way to keep, rerole or delete each turn, and up to two insertions at every place."""
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for letter, fault in zip(letters, faults, strict=True):
        own = [(2, "D", "")]
        if fault not in "bd":
            extra = 5 * (fault == "t")
            own += [(extra, "K", letter), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        choices.append([(5 * len(i) + cost, "I" * len(i) + action, i + role) for i in inserts for cost, action, role in own])
    choices.append([(5 * len(i), "I" * len(i), i) for i in inserts])
    found = []
    for edits in itertools.product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            found.append((sum(e[0] for e in edits), "".join(e[1] for e in edits)))
    return min(found)


def report(spark, rows):
    parsed = dialogues.parts(spark.createDataFrame(rows, SCHEMA))
    found = dialogues.report(parsed)
    turns: dict = {}
    for part in dialogues.repaired(parsed, found).orderBy("conv_id", "block", "part").collect():
        turns.setdefault(part["conv_id"], []).extend((turn["role"], turn["text"]) for turn in part["turns"])
    return {row["conv_id"]: row for row in found.collect()}, turns


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(4)
    wanted, rows = {}, []
    for conv in range(60):
        letters = "".join(rng.choices("suat", [1, 4, 4, 1], k=rng.randint(1, 3)))
        faults = "".join(rng.choices("bt ", [1, 1, 4], k=len(letters)))
        text = {"b": lambda i: " \n", "t": lambda i: f"cut {i}", " ": lambda i: f"whole {i}. "}
        rows += [(conv, i, NAMES[letter], text[fault](i), "x") for i, (letter, fault) in enumerate(zip(letters, faults, strict=True))]
        wanted[conv] = cheapest(letters, faults)
    found, turns = report(spark, rows)
    assert {conv: (row["cost"], row["audit"]) for conv, row in found.items()} == wanted
    for conv in found:
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns.get(conv, [])))


def test_faults_of_a_conversation(spark):
    rows = [
        (1, None, None, None, None), (1, 0, "user", "Hello?", ""), (1, 0, "user", "Hello?", ""), (1, 1, "assistant", "Hello.", ""),
        (1, 4, "user", "Hello?", ""), (1, 5, "user", "and then", ""), (1, 6, "assistant", "Good.", ""), (None, 3, "assistant", "Alone.", "")]
    found, turns = report(spark, rows)
    row = found[1]
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (2, 1, 2, 1, 3)
    assert (row["cost"], row["audit"]) == (10, "DKDDDDK")
    assert turns[1] == [("user", "Hello?"), ("assistant", "Good.")]
    assert (found[None]["cost"], found[None]["audit"]) == (2, "D") and not turns[None]
    assert dialogues.report(dialogues.parts(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_conversations_are_parsed_in_blocks(spark):
    rng = random.Random(8)
    letters = "s" + "".join(rng.choices("uuaa", k=1500))
    rows = [(1, i, NAMES[letter], f"text {i}.", "") for i, letter in enumerate(letters)]
    rows += [(2, 7, NAMES[letter], f"{i:04} same turn.", "") for i, letter in enumerate("ua" * 600)]  # all in one block
    found, turns = report(spark, rows)
    tops = {exit: (cost, audit) for entry, exit, cost, audit in dialogues.parse("".join(letter + " " for letter in letters)) if entry == dialogues.START}
    ends = [tops["a"], (tops["u"][0] + 5, tops["u"][1] + "I"), (tops["s"][0] + 10, tops["s"][1] + "II") if "s" in tops else tops["a"], tops[dialogues.START]]
    assert (found[1]["cost"], found[1]["audit"]) == min(ends) and len(found[1]["pieces"]) == 3
    assert found[1]["gaps"] == found[2]["gaps"] == 0 and len(found[2]["pieces"]) == 3
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns[1]))
    assert found[2]["illegal"] == sum(a + b not in ("ua", "au") for a, b in itertools.pairwise("a" * 600 + "u" * 600))
