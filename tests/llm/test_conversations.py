"""Repair of conversations against brute force. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from cobble.llm.conversations import conversation_digests, repair, repair_conversations


def brute(letters, longest):
    """The cheapest audit, by trying all up to some length."""
    n, best = len(letters) // 2, (10**9, "")
    for size in range(longest + 1):
        for audit in map("".join, product("DIKR", repeat=size)):
            if size - audit.count("I") != n:
                continue
            cost, at, roles = 0, 0, [""]
            for edit in audit:
                initial, fault = ("", "") if edit == "I" else (letters[2 * at], letters[2 * at + 1])
                at += edit != "I"
                if edit in "KR" and fault in "bd":
                    break
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + 3 * (edit in "KR" and fault == "t")
                if edit != "D":
                    roles = [r + x for r in roles for x in (initial if edit == "K" else "ua")]
            else:
                if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                    best = min(best, (cost, audit))
    return best


def test_repair_equals_brute_force():
    r = random.Random(1)
    for _ in range(150):
        letters = "".join(r.choice("suuaa?") + r.choice("---tbd") for _ in range(r.randrange(5)))
        assert repair(letters) == brute(letters, 7), letters


def test_parts_of_long_conversations_fit_together(monkeypatch):
    from cobble.llm import conversations

    r = random.Random(2)
    for _ in range(60):
        letters = "".join(r.choice("suuaa?") + r.choice("----tbd") for _ in range(r.randrange(17)))
        whole = repair(letters)
        for turns in (1, 3, 5):
            monkeypatch.setattr(conversations, "PART_TURNS", turns)
            assert repair(letters) == whole, letters
        monkeypatch.undo()
    cost, audit = repair("u-a-" * 2000 + "ut")
    assert (cost, audit) == (4, "K" * 4000 + "D")


def test_odd_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Yes?"),
            (2, None, "assistant", "Hello."), (2, 5, "user", "Cut off"), (2, 5, "user", "Cut off"), (2, 7, None, "What."),
            (3, 1, "user", None), (3, 2, "user", " \n"), (None, 1, "user", "A."), (None, 2, "assistant", "B."), (None, 2, "assistant", "B.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    # Columns whose names the operator uses itself.
    df = df.withColumns({"at": F.lit("x"), "id": F.lit(2), "letters": F.lit(3), "conv": F.lit(4)})
    report, repaired = repair_conversations(df, df.select("conv_id").union(spark.sql("SELECT 9L")))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (1, 0, 1, 1, 2, 13, "IKKDR"), 3: (0, 2, 0, 0, 1, 8, "DD"),
                   None: (0, 0, 1, 0, 1, 4, "KKD"), 9: (0, 0, 0, 0, 0, 0, "")}
    texts = {}
    for r in repaired.orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["system:Be kind.", "user:Hi!", "assistant:Yes?"] and texts[None] == ["user:A.", "assistant:B."] and 3 not in texts
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_a_long_conversation_and_an_empty_table(spark):
    turn = F.col("id")
    role = F.when(turn % 2 == 0, "user").otherwise("assistant")
    df = spark.range(5000).select(F.lit("c").alias("conv_id"), turn.alias("turn"), role.alias("role"), F.concat(turn.cast("string"), F.lit(".")).alias("text"))
    report, repaired = repair_conversations(df)
    assert report.first().audit == "K" * 5000 and repaired.count() == 5000
    report, repaired = repair_conversations(df.limit(0))
    assert report.count() == repaired.count() == 0
