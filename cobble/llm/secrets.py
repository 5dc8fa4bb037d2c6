"""Secrets in texts: known formats, and strings that look random rather than written.

Two character-pair models, one of random strings and one of ordinary words and
identifiers, are counted over the corpus itself: secrets in a known format teach
the first, all other long tokens the second. Keys can also be random in another
way than the known ones, so drawing every character alike is a second model of
random strings, and the only one in a corpus without known secrets.
A token joins the findings when a random model explains it better by a margin.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.texts import map_texts
from cobble.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")

# Runs of the characters that keys and identifiers are made of; all are judged.
RUN = re.compile("[A-Za-z0-9+/_=-]{12,}")
CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# How much likelier, per character (natural logarithm), a random string must be.
MARGIN = 0.5


# Bytes of lower-case hex digits as x, all others as a blank: a quick test for long runs.
HEX_MAP = bytes(ord("x") if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def names_secret(low: str) -> bool:
    """Whether a lower-cased text holds any of the names that secrets are assigned to."""
    return any(name in low for name in NAMES)


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, start of the value)`` of all matches of known formats."""
    found = []
    if b"x" * 16 in text.encode().translate(HEX_MAP):
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if ("=" in text or ":" in text) and names_secret(text.lower()):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found


def free_runs(text: str, known: list):
    """Matches of RUN that touch none of the ``known`` spans."""
    spans, at, end = sorted((s, e) for s, _, e, _ in known), 0, 0
    for m in RUN.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            end, at = max(end, spans[at][1]), at + 1
        if end <= m.start():
            yield m


def pairs(token: str) -> zip:
    """Neighbouring characters, with a line feed before the first."""
    return zip("\n" + token, token)


def count_pairs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(random, first, second, n)``: character pairs of known secrets and of all other long tokens.

    At most some thousand rows, whatever the size of ``docs``.
    """

    def start():
        def work(rows):
            counts, words = Counter(), Counter()
            for text in rows["text"]:
                taken = set()
                known = known_spans(text or "")
                for _, _, end, value in known:
                    if value not in taken:
                        counts.update((True, *p) for p in pairs(text[value:end]))
                    taken.update(range(value, end))
                words.update(m[0] for m in free_runs(text or "", known))
            for word, n in words.items():
                for p in pairs(word):
                    counts[False, *p] += n
            return [*zip(*((*k, n) for k, n in counts.items()))] or [[], [], [], []]

        return work

    counted = map_texts(docs.select(F.col(text_col).alias("text")), "random boolean, first string, second string, n long", start)
    return counted.groupBy("random", "first", "second").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_col: str = "text") -> dict[tuple[str, str], tuple[float, float]]:
    """Log-likelihood ratios, random against ordinary, of each character pair: random like known secrets, and evenly random."""
    counts = {True: Counter(), False: Counter()}
    for random, first, second, n in count_pairs(docs, text_col).collect():
        counts[random][first, second] += n
    # Behind a rare character the frequencies of single characters decide, and those start out even.
    size, single = len(CHARACTERS), {}
    for k, x in counts.items():
        seen = Counter()
        for (_, second), n in x.items():
            seen[second] += n
        single[k] = {c: (seen[c] + 0.5) / (seen.total() + 0.5 * size) for c in CHARACTERS}
    ratio = {}
    for first in "\n" + CHARACTERS:
        totals = {k: sum(x[first, c] for c in CHARACTERS) for k, x in counts.items()}
        for second in CHARACTERS:
            p = {k: (x[first, second] + 0.5 * size * single[k][second]) / (totals[k] + 0.5 * size) for k, x in counts.items()}
            ratio[first, second] = math.log(p[True] / p[False]), math.log(1 / size / p[False])
    return ratio


def looks_random(token: str, ratio: dict) -> bool:
    """Whether one of the random models explains ``token`` better by the margin."""
    return max(map(sum, zip(*(ratio[p] for p in pairs(token))))) > MARGIN * len(token)


def find_secrets(docs: DataFrame, ratio: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans array<struct<kind, start, end>>)`` for each row of ``docs``.

    Positions count code points, ends are exclusive, spans come by start and
    then by kind (assign, access, hex, random). Random spans never touch a span
    of a known format. NULL and empty texts have none; repeated rows and NULL
    keys give one row each; other columns are ignored. With an empty ``ratio``
    only known formats are found.
    """
    spark = docs.sparkSession

    def spans(text):
        found = known_spans(text)
        if ratio:
            found += [(m.start(), 3, m.end(), m.start()) for m in free_runs(text, found) if looks_random(m[0], ratio)]
        return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in sorted(found)]

    def start():
        return lambda rows: (rows["key"], [spans(t or "") for t in rows["text"]])

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return map_texts(rows, f"`{id_col}` {key}, spans array<struct<kind:string,start:int,end:int>>", start)


def mask_secrets(docs: DataFrame, ratio: dict, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; NULL stays NULL."""
    names, at = docs.columns, docs.columns.index(text_col)
    keyed = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)))
    found = find_secrets(keyed.select(F.struct("*").alias("row"), F.col(f"c{at}").alias("text")), ratio, "row", "text")
    text, spans = F.col(f"row.c{at}"), F.col("spans")
    # Merge from the left: text up to each span that starts behind the last end.
    empty = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    cut = F.aggregate(spans, empty, lambda a, s: F.when(s["end"] <= a["end"], a).otherwise(F.struct(
        F.concat(a["text"], F.when(s["start"] < a["end"], F.lit("")).otherwise(
            F.concat(text.substr(a["end"] + 1, s["start"] - a["end"]), F.lit(mask)))).alias("text"), s["end"].alias("end"))))
    masked = F.when(F.size(spans) == 0, text).otherwise(F.concat(cut["text"], text.substr(cut["end"] + 1, F.length(text))))
    return found.select(*((masked if i == at else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(names)))


def listed(spans, *kinds: str):
    """``kind:start:end`` of the spans of ``kinds`` (all without), joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, train(docs)).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(spans, *KINDS[:3]), 256).alias("base_sha256"), listed(spans).alias("spans")
    )
