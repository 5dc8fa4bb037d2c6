"""Quality rules that need the whole corpus: lines that recur across a host's documents.

Menus, licences and footers recur on many documents of their host. Those lines
are removed, and a document that little is left of is rejected.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.texts import map_texts, words_of
from cobble.operators.joins import split_by_match
from cobble.session import checkpointed
from cobble.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

# What doesn't tell lines apart: digits, and blanks but the line feed.
IGNORED = b"0123456789 \t\x0b\x0c\r"

# A line is removed when over MAX_DOCUMENTS different documents of its host hold
# it, however many documents the host has.
MAX_DOCUMENTS = 10

# A document is rejected when fewer characters, or a smaller share of them, are left.
MIN_CHARS = 50
MIN_LEFT = 0.2


def repeated_words(words: list) -> int:
    """Words inside five-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    total = end = 0
    for at, w in enumerate(windows):
        if w in twice:
            total += at + 5 - max(at, end)
            end = at + 5
    return total


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    text = text or ""
    words = words_of(text)
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    letters = len(text) - sum(map(text.count, BLANKS))
    return len(words), letters, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def line_keys(text: str | None, host: str) -> list[int | None]:
    """A 64-bit key for each line of ``text``: equal for lines of a host that differ only in case, digits and spaces.

    Lines of nothing but digits and spaces have none.
    """
    lines = (text or "").lower().encode().translate(None, IGNORED).split(b"\n")
    start = xxhash.xxh3_64_intdigest(host.encode())
    return [int.from_bytes(xxhash.xxh3_64_digest(x, start), "big", signed=True) if x else None for x in lines]


def without_lines(text: str | None, host: str, recurring: list | None) -> str | None:
    """``text`` less every line whose key is in ``recurring``, and less the blank lines behind it."""
    if not recurring:
        return text
    recurring, left, removed = set(recurring), [], False
    for line, key in zip(text.split("\n"), line_keys(text, host)):
        removed = key in recurring or removed and not line.strip(BLANKS)
        if not removed:
            left.append(line)
    return "\n".join(left)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Each document without its host's recurring lines, with counts and verdict.

    Columns: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (all of the whole text), ``base_failed``
    (too short or too repetitive by itself), ``kept``, ``chars_left`` (length of the
    text that is left) and ``text_col``, the text that is left.

    Lines are compared in lower case without digits and spaces, and every
    occurrence of a recurring line is removed.
    Exact copies of a document count once, so being copied doesn't make its
    lines boilerplate. NULL hosts form one host. NULL and empty texts have no
    words and fail; repeated rows and NULL keys are judged one by one.
    """
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    # Whole texts are identified by hash, so the lines need no key of their own.
    rows = rows.withColumn("doc", F.xxhash64("host", F.coalesce("text", F.lit(""))))

    def find_lines():
        return lambda rows: (rows["doc"], [list({k for k in line_keys(*x) if k is not None}) for x in zip(rows["text"], rows["host"])])

    # Copies are dropped while a document's lines are still one list.
    lines = map_texts(rows.select("doc", "text", "host"), "doc long, lines array<long>", find_lines).dropDuplicates(["doc"]).select("doc", F.explode("lines").alias("line"))
    common = lines.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") > max_documents).select("line")
    recurring = checkpointed(lines.join(common, "line").groupBy("doc").agg(F.collect_list("line").alias("recurring")))
    # Texts are what weighs most, so only those that may lose lines are shuffled to meet them.
    cut, whole = split_by_match(rows, recurring, "doc")
    rows = cut.join(recurring, "doc", "left").unionByName(whole, allowMissingColumns=True)

    def start():
        def work(rows):
            left = [*map(without_lines, rows["text"], rows["host"], rows["recurring"])]
            return (rows["key"], *zip(*map(text_counts, rows["text"])), [len(t or "") for t in rows["text"]], [len(t or "") for t in left],
                    [bool(x) for x in rows["recurring"]], left)

        return work

    key = docs.schema[id_col].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = map_texts(rows.select("key", "text", "host", "recurring"),
                        f"key {key}, " + ", ".join(f"{n} long" for n in [*names, "length", "chars_left"]) + ", cut boolean, left string", start)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    enough = (F.col("chars_left") >= MIN_CHARS) & (F.col("chars_left") >= MIN_LEFT * F.col("length")) | ~F.col("cut")
    return counted.select(F.col("key").alias(id_col), *names, failed.alias("base_failed"), (~failed & enough).alias("kept"), "chars_left", F.col("left").alias(text_col))


def document_line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without recurring lines, its text counts and whether it is kept."""
    return judge_documents(read_table(spark, sf_dir, "documents"))
