"""Conversations brought back to their form: an optional system turn, then user and assistant in turn.

Each conversation is aligned with every length that a well-formed one could have,
and the cheapest edits win. They are also returned as a text of letters, the audit:
D deletes a turn, I inserts an empty one, K keeps one, R gives it another role.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobble.llm.texts import map_texts
from cobble.operators.ranking import group_positions
from cobble.session import checkpointed

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# Who may speak after whom; nobody has spoken yet at the start. A conversation
# may end before it starts or after the assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# Turns aligned at once. Longer conversations are aligned part by part.
PART_TURNS = 16
NEVER = (1 << 60, "")

# Turns of a conversation put together in a first step, wherever they are.
GATHERED = 1000


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Least cost of turning ``turns`` into ``target`` and its first audit in ASCII order.

    ``turns`` has two characters a turn, its role's initial and its fault. Cells
    through which no way costs ``limit`` or less are left out (Ukkonen's band);
    None when that leaves no way.
    """
    n, m = len(turns) // 2, len(target)

    def shift(by: int) -> int:
        return INSERT * max(by, 0) + DELETE * max(-by, 0)

    band = [d for d in range(-n, m + 1) if shift(d) + shift(m - n - d) <= limit]
    if not band:
        return None
    # What is still to pay from turn i and target place j on, and the first edit.
    cells = {(n, m): (0, "")}
    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            ways = []
            if i < n:
                ways.append((DELETE + cells.get((i + 1, j), NEVER)[0], "D"))
            if j < m and target[j] != "s":
                ways.append((INSERT + cells.get((i, j + 1), NEVER)[0], "I"))
            if i < n and j < m and turns[2 * i + 1] not in "bd":
                rest = TRUNCATED * (turns[2 * i + 1] == "t") + cells.get((i + 1, j + 1), NEVER)[0]
                if turns[2 * i] == target[j]:
                    ways.append((rest, "K"))
                elif target[j] != "s":
                    ways.append((REROLE + rest, "R"))
            if ways:
                cells[i, j] = min(ways)
    cost, i, j, audit = cells.get((0, 0), NEVER)[0], 0, 0, []
    if cost >= NEVER[0]:
        return None
    while (i, j) != (n, m):
        audit.append(edit := cells[i, j][1])
        i, j = i + (edit != "I"), j + (edit != "D")
    return cost, "".join(audit)


@lru_cache(100_000)
def part_repairs(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """The cheapest repair of some turns after the role ``last``, for each role it can end with."""
    n, best = len(turns) // 2, {}
    lengths = sorted(range(7 * n // 3 + 4), key=lambda m: INSERT * max(m - n, 0) + DELETE * max(n - m, 0))
    for m in lengths:
        for first in NEXT[last] if m else "-":
            pair = "au" if first == "a" else "ua"
            target = ("s" * (first == "s") + pair * m)[:m]
            end = target[-1] if m else last
            limit = best[end][0] if end in best else DELETE * n + INSERT * m
            if (found := align(turns, target, limit)) and found < best.get(end, NEVER):
                best[end] = found
    return best


def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation.

    Parts are joined by the role between them. Ways that have used up the same turns
    at the same cost never begin with one another, so the first in ASCII order stays first.
    """
    best = {"": (0, "")}
    for at in range(0, len(turns), 2 * PART_TURNS):
        after = {}
        for last, (cost, audit) in best.items():
            for end, (more, edits) in part_repairs(turns[at:at + 2 * PART_TURNS], last).items():
                after[end] = min(after.get(end, NEVER), (cost + more, audit + edits))
        best = after
    return min(best[end] for end in ENDS if end in best)


def repaired_places(audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation, its place before and its new role, if any."""
    made = [edit for edit in audit if edit != "D"]
    at, places, roles = 0, [], []
    for edit in audit:
        if edit != "D":
            role = "ua"[(len(places) + len(made)) % 2]
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else ROLES[role])
        at += edit != "I"
    return places, roles


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired turns.

    The first table has a row for each conversation: ``conv_col``, ``gaps`` (turn
    numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns with that fault, the first that applies: no text; role and
    text as in an earlier turn; no end mark), ``illegal`` (neighbours whose roles
    don't follow each other), ``cost`` and ``audit``. ``conversations`` may name
    more conversations, which get a row even if they have no turns.

    The second has ``conv_col``, ``turn_col`` (from 0 on), ``role_col`` and
    ``text_col``. Blank and duplicate turns are always deleted; of truncated ones
    those that cost less to keep stay, and inserted ones have no text.

    Turns are taken by ``turn_col``, NULL first, ties by role, then by a hash of the text.
    NULL roles and texts count as one space. NULL conversations form one; other columns are ignored.
    No conversation's texts ever meet in one place, only one letter a turn, as in the audit.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    # In a struct, NULL ids equal each other.
    rows = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    rows = group_positions(rows, "conv", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")], "at")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    facts = rows.select("conv", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
                        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    first = rows.groupBy("conv", "role", "digest").agg(F.min("at").alias("at")).select("conv", "at", F.lit(True).alias("first"))
    facts = facts.join(first, ["conv", "at"], "left")
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    facts = facts.select("conv", F.floor(F.col("at") / GATHERED).alias("part"), "at", F.concat("initial", fault).alias("letters"))

    def in_order(by: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, "letters"))), lambda x: x["letters"]), "").alias("letters")

    letters = facts.groupBy("conv", "part").agg(in_order("at")).groupBy("conv").agg(in_order("part"))
    spans = rows.filter("turn IS NOT NULL").select("conv", "turn").distinct().groupBy("conv").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    named = letters.join(spans, "conv", "left")
    if conversations is not None:
        named = conversations.select(F.struct(F.col(conv_col).alias("id")).alias("conv")).distinct().join(named, "conv", "left")
    named = named.select("conv.id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), F.coalesce("letters", F.lit("")).alias("letters"))

    def start():
        def judge(letters: str):
            cost, audit = repair(letters)
            initials, faults = letters[::2], letters[1::2]
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, *repaired_places(audit)

        return lambda rows: (rows["id"], rows["gaps"], *zip(*map(judge, rows["letters"])))

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    judged = checkpointed(map_texts(named, f"id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, places array<long>, roles array<string>", start))
    made = judged.select(F.struct("id").alias("conv"), F.posexplode(F.arrays_zip("places", "roles")).alias("turn", "x"))
    made = made.select("conv", F.col("turn").cast("long").alias("made"), F.col("x.places").alias("at"), F.col("x.roles").alias("new_role"))
    repaired = made.join(rows.select("conv", "at", "role", "text"), ["conv", "at"], "left").select(
        F.col("conv.id").alias(conv_col), F.col("made").alias(turn_col), F.coalesce("new_role", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col))
    return judged.select(F.col("id").alias(conv_col), *counts, "audit"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text`` in order of ``turn``.

    The turns stream through the hash one by one; none are held.
    """
    rows = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").cast("binary").alias("line"))

    def run(batches):
        now, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for i, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or i != now:
                    if digest:
                        ids.append(now)
                        digests.append(digest.hexdigest())
                    now, digest = i, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column("conv_id").type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.column("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(run, f"conv_id {kind}, sha256 string")
