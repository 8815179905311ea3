"""Conversations made up for these tests, with deliberate faults."""

import hashlib
import random
import re

from csvlake.llm import conversation_repair as repair

PLACE = {"s": repair.SYSTEM, "u": repair.USER, "a": repair.ASSISTANT}


def every_repair(turns):
    """The cheapest and then ASCII-least of all sequences of edits of ``(initial, fault)`` turns."""
    best = None

    def go(i, roles, cost, audit):
        nonlocal best
        if (best and cost > best[0]) or not re.fullmatch("s?(ua)*u?", roles) or len(roles) > len(turns) + 3:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
            best = cost, audit
        for role in "ua":
            go(i, roles + role, cost + 2, audit + "I")
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 3, audit + "D")
            if fault <= repair.TRUNCATED:
                go(i + 1, roles + initial, cost + fault, audit + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + fault, audit + "R")

    go(0, "", 0, "")
    return best


def test_edits_match_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        turns = [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(6))]
        turns = turns[:1] * rng.randrange(1, 6) if rng.random() < 0.3 else turns
        assert repair.cheapest_edits(bytes(4 * PLACE.get(r, 0) + f for r, f in turns)) == every_repair(turns)


def test_long_runs():
    user = 4 * repair.USER
    cost, audit = repair.cheapest_edits(bytes([user]) * 100_001)
    # Every second turn becomes the assistant's; the last one needs an answer.
    assert cost == 100_002 and audit.count("K") + audit.count("R") + audit.count("I") + audit.count("D") == len(audit)
    assert repair.cheapest_edits(bytes([user + repair.BLANK]) * 70_000) == (210_000, "D" * 70_000)


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "Where?"), (2, 1, "user", "There?"), (2, 4, "assistant", "cut off, he"),
        (3, None, "user", " \n"), (3, None, None, None),
        (4, 0, "user", "Again."), (4, 1, "assistant", "Yes."), (4, 2, "user", "Again."), (4, 2, "user", "Again."),
        (None, 0, "user", "No id?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[2])[1:8] == (2, 0, 0, 1, 1, 3, "KIKK")
    assert tuple(found[3])[1:8] == (0, 2, 0, 0, 1, 6, "DD")
    assert tuple(found[4])[1:8] == (0, 0, 2, 0, 1, 6, "KKDD")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 2, "KI")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[2].repaired_sha256 == digest("user:Where?", "assistant:", "user:There?", "assistant:cut off, he")
    assert found[3].repaired_sha256 == digest()
    out = repair.repaired_turns(turns, repair.conversation_edits(turns)).where("conv_id = 2").orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in out] == [(1, "user", "Where?"), (2, "assistant", ""), (3, "user", "There?"), (4, "assistant", "cut off, he")]
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_one_conversation_over_many_batches(spark):
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(5, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(200)] + [(i, 0, "user", "x.") for i in range(6, 30)]
        found = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(found) == 25 and found[5].audit == "K" * 200
    assert found[5].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows[:200]).encode()).hexdigest()
