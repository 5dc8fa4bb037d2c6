"""Session helpers: a tuned session for scripts and a shared work folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces
# small shuffles at run time, and its skew handling splits oversized join
# partitions. Timestamps without zone are read as written.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "cobble", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write and reload data, save models or cut lineage put their files
    there, because every executor can reach it. When the setting is absent and
    the session runs in local mode (tests, a laptop) a fresh folder is made and
    registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        # The setting is fixed once the session starts, so register the folder
        # as the context's checkpoint folder instead (later calls find it there).
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cobble-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this call, under the shared root for ``job``."""
    return f"{shared_root(spark)}/cobble/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read more than once (for example to count partitions
    and then to number rows) so both reads see the same rows, and so a lost
    executor does not force recomputation from the raw input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
