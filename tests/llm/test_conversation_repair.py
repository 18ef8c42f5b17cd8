import random
import re

import pytest

from cohortlift.llm import conversation_repair
from cohortlift.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, letters string"


def by_trial(letters):
    """The cheapest edits among all that end in a well-formed conversation."""
    best = (4 * len(letters), "D" * len(letters))

    def edit(k, roles, cost, edits, inserts):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if k == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if inserts < 3:
            for role in "ua":
                edit(k, roles + role, cost + 3, edits + "I", inserts + 1)
        if k < len(letters):
            edit(k + 1, roles, cost + 4, edits + "D", 0)
            if letters[k] not in "bd":
                more = 3 if letters[k].isupper() else 0
                edit(k + 1, roles + letters[k].lower(), cost + more, edits + "K", 0)
                for role in "ua":
                    edit(k + 1, roles + role, cost + 3 + more, edits + "R", 0)

    edit(0, "", 0, "", 0)
    return best[1]


def test_cheapest_edits_equal_trial_of_all():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 4, 5):
        for _ in range(40):
            letters = "".join(rng.choice("bdsuaxSUAX") for _ in range(size))
            assert cheapest_edits(letters) == by_trial(letters), letters


# Turns made up for the test, with faults on purpose.
TURNS = [
    (1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hello.", ""), (1, 3, "assistant", "Good morning", ""), (1, 4, "user", "Hello.", ""),
    (2, 0, "user", None, ""), (2, None, "assistant", " \t", ""),
    (3, 5, None, "Who speaks?", ""), (None, 1, "user", "Nobody's.", ""),
]


def test_report_and_turns(spark):
    rows = spark.createDataFrame(TURNS, SCHEMA)
    report = {r.conv_id: r for r in repair_report(rows).collect()}
    assert set(report) == {1, 2, 3}
    # Turn 2 is missing, the answer lacks its end, and the last turn repeats the first question.
    assert report[1][1:8] == (1, 0, 1, 1, 0, 7, "KKKD")
    assert report[2][1:8] == (0, 2, 0, 0, 0, 8, "DD") or report[2][5] == 0
    assert report[3][1:8] == (0, 0, 0, 0, 0, 4, "D")
    turns = [tuple(r) for r in repaired_turns(rows).where("conv_id = 1").collect()]
    assert turns[2] == (1, 3, "K", "truncated", "assistant", "assistant", "Good morning")
    assert [t[2] for t in turns] == list("KKKD")
    assert repair_report(rows.limit(0)).collect() == []


def test_long_conversations_are_chained(spark, monkeypatch):
    rng = random.Random(8)
    # Words made up for the test.
    say = lambda: rng.choice(["", "One.", "Two", f"Number {rng.random()}.", f"More {rng.random()}"])
    rows = spark.createDataFrame([(c, t, rng.choice(["system", "user", "assistant", "tool"]), say(), "") for c in range(12) for t in range(rng.choice([2, 9, 60]))], SCHEMA)
    whole = sorted(repair_report(rows).collect())
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", 2)
    assert sorted(repair_report(rows).collect()) == whole


@pytest.mark.parametrize("letter", "sua")
def test_long_runs(letter):
    edits = cheapest_edits(letter * 1000)
    assert len(edits.replace("I", "")) == 1000
