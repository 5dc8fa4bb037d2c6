"""Token counts by greedy longest match, in one pass over each word's characters.

The vocabulary is a trie with failure links. Falling back along a link pops
the pieces matched so far; how many those are is computed beforehand, so a
word's count needs neither its pieces nor a second look at a character.
"""

from __future__ import annotations

from collections import Counter, deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.sentencepieces import MARK, default_model
from cobble.llm.texts import file_bytes, map_texts
from cobble.sources.tables import read_table

# Distinct words whose counts a task remembers.
TABLE_SIZE = 500_000


class PieceCounter:
    """Counts the greedy longest pieces of words. ``mark`` starts every word."""

    def __init__(self, pieces, mark: str = MARK):
        self.mark = mark
        self.child: dict[tuple[int, str], int] = {}
        ends = {0: False}
        edges: dict[int, list[tuple[str, int]]] = {0: []}
        for piece in pieces:
            node = 0
            for c in piece:
                if (node, c) not in self.child:
                    self.child[node, c] = new = len(ends)
                    ends[new], edges[new] = False, []
                    edges[node].append((c, new))
                node = self.child[node, c]
            ends[node] = node != 0
        # -1: nothing matched so far can be turned into pieces.
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        queue = deque([0])
        while queue:
            at = queue.popleft()
            for c, node in edges[at]:
                queue.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                back, popped = self.link[at], self.popped[at]
                while back >= 0 and (back, c) not in self.child:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[node], self.popped[node] = self.child[back, c], popped

    def count(self, word: str) -> int | None:
        """Number of pieces of ``word``; None when greedy matching gets stuck."""
        child, link, popped = self.child, self.link, self.popped
        node = total = 0
        for c in self.mark + word:
            while (after := child.get((node, c))) is None:
                if link[node] < 0:
                    return None
                total += popped[node]
                node = link[node]
            node = after
        while node:
            if link[node] < 0:
                return None
            total += popped[node]
            node = link[node]
        return total


def plain_pieces(model: bytes) -> list[str]:
    """The text pieces of a SentencePiece vocabulary: no control, unknown or byte pieces."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_proto=model)
    return [m.id_to_piece(i) for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]


def count_tokens(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_tokens, n_unknown)`` for each row of ``docs``.

    Words are runs of anything but white space; each is marked at its start and
    cut greedily into the longest pieces. A word that greedy matching cannot
    cut counts as one token and as unknown. NULL and empty texts have no words;
    repeated rows and NULL keys give one row each; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def start():
        counter, known = vocabulary.value, {}

        def work(rows):
            out = []
            for text in rows["text"]:
                words = tokens = unknown = 0
                for word, n in Counter((text or "").split()).items():
                    if word not in known:
                        if len(known) >= TABLE_SIZE:
                            known.clear()
                        known[word] = counter.count(word)
                    size = known[word]
                    words += n
                    tokens += n * (size or 1)
                    unknown += n * (size is None)
                out.append((words, tokens, unknown))
            return rows["key"], *zip(*out)

        return work

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return map_texts(rows, f"`{id_col}` {key}, n_words long, n_tokens long, n_unknown long", start)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, word pieces and unknown words of every document."""
    return count_tokens(read_table(spark, sf_dir, "documents"), plain_pieces(file_bytes(default_model())))
