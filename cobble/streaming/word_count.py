"""Word counts of text lines arriving as a stream, exactly once across restarts.

Each micro-batch counts its own words and writes them to a folder named by the
batch id, replacing that folder if the batch is replayed. The source offsets
live in the checkpoint, so after a stop (or a lost driver) the query resumes
with the first uncommitted batch, and a replayed batch reads the same files
and rewrites the same folder: nothing is lost or counted twice. Keeping no
aggregation state in the stream means the state store never grows with the
vocabulary; the final totals are one aggregation over the per-batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.plans.text_lines import word_counts
from cobble.session import run_folder
from cobble.sources.tables import read_table

LINE_SCHEMA = "value string"


def start_word_count(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None):
    """Start a query over the Parquet files matching ``source`` that writes
    per-batch word counts under ``sink``; it stops when no input is left. A
    batch takes all files there are, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        word_counts(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def total_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Sum the per-batch counts into one row per word."""
    return (spark.read.schema("word string, count long").parquet(sink)
            .groupBy("word").agg(F.sum("count").cast("long").alias("count")))


def log_word_count_stream(spark: SparkSession, base: str, waves: int = 2, files_per_wave: int = 4) -> DataFrame:
    """Count the words of ``log_lines`` read as a stream that is stopped and
    restarted.

    The table's lines are staged as files in ``waves`` arrivals (each line goes
    to one wave by a hash of its text). The query runs until the first wave is
    consumed and stops; the next wave arrives and the query restarts from its
    checkpoint. The result equals a batch word count of the whole table.
    """
    root = run_folder(spark, "log_word_count_stream")
    source, sink, checkpoint = f"{root}/source", f"{root}/counts", f"{root}/checkpoint"
    lines = read_table(spark, base, "log_lines").select("value")
    wave_of = F.pmod(F.xxhash64("value"), F.lit(waves))
    few = lines.rdd.getNumPartitions() < files_per_wave
    for w in range(waves):
        wave = lines.filter(wave_of == w)
        # Large inputs keep their own partitioning (one file per task); a small
        # one is spread so each arrival still spans several micro-batches.
        (wave.repartition(files_per_wave) if few else wave).write.mode("overwrite").parquet(f"{source}/wave={w}")
        query = start_word_count(spark, f"{source}/wave=*/*.parquet", sink, checkpoint)
        query.awaitTermination()
        query.stop()
    return total_counts(spark, sink)
