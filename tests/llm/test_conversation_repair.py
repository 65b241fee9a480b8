"""Cheapest edits against a search of all edits, and repaired conversations against worked-out values."""

from __future__ import annotations

import hashlib
import random
import re

from starmart.llm.conversation_repair import repair_conversations
from starmart.llm.edit_grammar import BLANK, CLEAN, REPEATED, ROLES, UNFINISHED, cheapest_edits, grammar, symbol

# Columns beside the four that count carry names that the repair uses inside. All turns are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, symbol int, _key string"


def _turns(spark, rows):
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)


def _digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _by_search(codes: bytes) -> tuple[int, str]:
    """Try every edit of every turn, with up to two inserted turns between."""
    found = []

    def go(i, said, cost, edits, inserted):
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", said):
            found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(i, said + role, cost + 5, edits + "I", inserted + 1)
        if i < len(codes):
            role, fault = divmod(codes[i], 4)
            go(i + 1, said, cost + 2, edits + "D", 0)
            if fault in (CLEAN, UNFINISHED):
                price = cost + 5 * (fault == UNFINISHED)
                go(i + 1, said + (ROLES + "?")[role], price, edits + "K", 0)
                for other in "ua":
                    go(i + 1, said + other, price + 1, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_equal_those_of_a_full_search():
    rng = random.Random(3)
    codes = [symbol(role, fault) for role in range(4) for fault in (CLEAN, CLEAN, BLANK, REPEATED, UNFINISHED)]
    sequences = [bytes(rng.choice(codes) for _ in range(rng.randrange(5))) for _ in range(120)]
    assert cheapest_edits(sequences) == [_by_search(one) for one in sequences]


def test_rules_spell_the_sequences():
    rng = random.Random(4)
    sequences = [bytes(rng.choice([4, 8]) for _ in range(rng.randrange(90))) for _ in range(40)] + [b"", bytes([4] * 33)]
    rules, written = grammar(sequences)

    def spelled(code):
        return bytes([code]) if code < 16 else b"".join(map(spelled, rules[code - 16]))

    assert rules and [b"".join(map(spelled, part.tolist())) for part in written] == sequences


def test_long_sequences_keep_one_answer():
    # Cut at a place where nothing is open, a long conversation costs what its parts cost.
    rng = random.Random(6)
    parts = [bytes(rng.choice([4, 8, 12, 5, 7]) for _ in range(700)) for _ in range(2)]
    whole, edits = cheapest_edits([parts[0] + parts[1]])[0]
    assert whole <= sum(cost for cost, _ in cheapest_edits(parts)) and len(edits.replace("I", "")) == 1400


def test_repairs_worked_out_by_hand(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 3, "assistant", "No"), (2, 4, "assistant", " \t"),
        (3, 5, "user", "Why?"), (3, 5, "user", "Why?"), (3, 9, "assistant", "So. "),
        (4, None, None, None), (None, 1, "user", "Lost."), (None, 2, "user", "Found."),
    ]
    ids = spark.createDataFrame([(5,), (5,), (1,)], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repair_conversations(_turns(spark, rows), ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", _digest("system:Be brief.", "user:Hi.", "assistant:Hello!")),
        2: (1, 1, 0, 1, 2, 5, "KRDD", _digest("user:One?", "assistant:Two?")),
        3: (3, 0, 1, 0, 1, 2, "KDK", _digest("user:Why?", "assistant:So. ")),
        4: (0, 1, 0, 0, 0, 2, "D", _digest("")),
        5: (0, 0, 0, 0, 0, 0, "", _digest("")),
        None: (0, 0, 0, 0, 1, 1, "KR", _digest("user:Lost.", "assistant:Found.")),
    }


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(30_000)] + [(2, 0, "tool", "x" * 300_000)]
    found = {row["conv_id"]: row for row in repair_conversations(_turns(spark, rows)).collect()}
    assert found[1]["audit"] == "K" * 30_000 and found[1]["repaired_sha256"] == _digest(*(f"{row[2]}:{row[3]}" for row in rows[:-1]))
    assert (found[2]["audit"], found[2]["cost"], found[2]["truncated"]) == ("D", 2, 1)
    assert repair_conversations(_turns(spark, [])).count() == 0
