"""SentencePiece ids of whole texts, from a table of distinct marked words.

No piece of a usual vocabulary goes on past the end of a word, so a text's ids
are those of its chunks (spaces and the word behind them) one after the other.
Each task segments every distinct chunk once and joins the ids by position.
"""

from __future__ import annotations

import os
import re
from array import array

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.texts import file_bytes, map_texts
from cobble.sources.tables import read_table

MARK = "▁"  # stands for a space in pieces
SPACED = re.compile(" ( *[^ ]*)")

# Distinct chunks a task remembers; the table starts afresh beyond it.
TABLE_SIZE = 400_000


def chunks_of(text: str | None) -> list[str]:
    """Words with the spaces before them, less the one space that starts each chunk.

    The library puts that space before every text it encodes.
    """
    if not text:
        return []
    text = text.replace(MARK, " ")
    return SPACED.findall(" " + text) if text[0] == " " or "  " in text else text.split(" ")


class ChunkEncoder:
    """Encodes and decodes texts as the SentencePiece library does, chunk by chunk."""

    def __init__(self, model: bytes, table_size: int = TABLE_SIZE):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece of this vocabulary crosses words")
        self.table = self.table_of_none()
        self.table_size = table_size
        self.begin = array("I", [self.model.bos_id()]).tobytes()
        self.end = array("I", [self.model.eos_id()]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids with begin and end, as little-endian unsigned 32-bit integers; NULL counts as empty."""
        split = [chunks_of(t) for t in texts]
        if len(self.table) > self.table_size:
            self.table = self.table_of_none()
        new = [c for c in set().union(*split) if c not in self.table]
        for chunk, ids in zip(new, self.model.encode(new, num_threads=1) if new else []):
            self.table[chunk] = array("I", ids).tobytes()
        return [self.begin + b"".join(map(self.table.__getitem__, chunks)) + self.end for chunks in split]

    def table_of_none(self) -> dict[str, bytes]:
        """Only the chunk of a single space, which the library would drop when alone."""
        return {"": array("I", [self.model.piece_to_id(MARK)]).tobytes()}

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; begin and end leave no trace, NULL gives an empty text."""
        return self.model.decode(array("I", ids or b"").tolist())


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """``(id_col, ids binary, decoded string)`` for each row of ``docs``.

    ``ids`` packs all token ids of the whole text, begin and end included, as
    little-endian unsigned 32-bit integers; ``decoded`` is the text they stand
    for (NULL without ``decode``). NULL texts count as empty (begin and end only); repeated rows and NULL
    keys give one row each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(file_bytes(model_path))

    def start():
        encoder = ChunkEncoder(model.value)

        def work(rows):
            ids = encoder.encode(rows["text"])
            return rows["key"], ids, [encoder.decode(x) if decode else None for x in ids]

        return work

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return map_texts(rows, f"`{id_col}` {key}, ids binary, decoded string", start)


def default_model() -> str:
    """The multilingual 32,000-piece model in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), default_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
