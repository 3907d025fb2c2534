import hashlib
import itertools
import random
import re

import pytest

from ledgerlens.llm.conversations import RESULT, cheapest_edits, repair_conversations

FORM = re.compile(r"(s?(ua)+)?")


def brute(turns):
    """Try all edits of every turn and up to as many insertions as can pay off."""
    best = None
    for edits in itertools.product("DKRQ", repeat=len(turns)):  # Q gives the role assistant
        cost, kept = 0, []
        for (initial, fault), edit in zip(turns, edits, strict=True):
            if edit != "D" and fault in ("blank", "duplicate"):
                break
            cost += 2 if edit == "D" else (edit != "K") + 5 * (fault == "truncated")
            kept.append((edit, "" if edit == "D" else initial if edit == "K" else "ua"[edit == "Q"]))
        else:
            for places in itertools.product(range(3), repeat=len(turns) + 1):
                price = cost + 5 * sum(places)
                if best and price > best[0]:
                    continue
                # The repaired form tells which role an inserted turn must have.
                slots = [x for i, n in enumerate(places) for x in [("I", "?")] * n + kept[i : i + 1]]
                pattern = "".join(x for _, x in slots)
                for role in itertools.product("ua", repeat=pattern.count("?")):
                    fill = iter(role)
                    if FORM.fullmatch("".join(next(fill) if x == "?" else x for x in pattern)):
                        audit = "".join(e for e, _ in slots).replace("Q", "R")
                        best = min(best or (price, audit), (price, audit))
    return best


def test_edits_match_brute_force():
    """Made-up turns of all kinds, up to four in a row."""
    pick = random.Random(3)
    kinds = list(itertools.product("sua x", ["", "", "", "blank", "duplicate", "truncated"]))
    cases = [[], *([k] for k in kinds), *(pick.choices(kinds, k=pick.randint(2, 4)) for _ in range(250))]
    for turns in cases:
        assert cheapest_edits(turns) == brute(turns), turns


def test_long_conversation():
    assert cheapest_edits([("u", "")] * 3000) == (1500, "KR" * 1500)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_worked_conversations(spark):
    """Made-up chat turns with one fault after the other."""
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hi!", 1), (1, 2, "assistant", "Hello.", 1),
        (2, 0, "user", "Why?", 1), (2, 0, "user", "Why?", 1), (2, 3, "assistant", "Because.", 1), (2, None, None, None, 1),
        (3, 5, "user", "One.", 1), (3, 6, "user", "Two.", 1), (3, 7, "tool", "cut off", 1),
        (4, 1, "user", " \t", 1), (None, 1, "user", "a.", 1), (None, 2, "assistant", "b.\n", 1),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 0, 2, 4, "DKDK", digest("user:Why?", "assistant:Because.")),
        3: (0, 0, 0, 1, 2, 3, "KRD", digest("user:One.", "assistant:Two.")),
        4: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:a.", "assistant:b.\n")),
    }


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_conversations(df).count() == 0 and repair_conversations(df).columns == [x.split()[0] for x in RESULT.split(", ")]
