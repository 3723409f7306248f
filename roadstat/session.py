"""Session defaults and the shared folder where jobs write tables.

Jobs that write tables (quarantine, rate table, stream sinks, checkpoints)
write under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must name shared storage that every executor can reach; the library
only reads it.  Callers that run without it (tests, a laptop) pass a
fallback folder once through :func:`ensure_work_dir`.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job assumes: adaptive execution (runtime coalescing,
# broadcast conversion of small shuffled sides and skew-join splitting), ANSI
# arithmetic and UTC dates.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roadstat",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local-mode session (one machine) without the setting gets a fresh
    temporary folder; on a cluster the setting is required, because a
    machine-local folder is not visible to the other executors.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and spark.sparkContext.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="roadstat-work-")
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "that every executor can reach")
    return folder


def ensure_work_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` if set, else set it to ``fallback``."""
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(fallback)
    return work_dir(spark)


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one written table."""
    return f"{work_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work folder and read it from there.

    Several branches of a plan then see the same rows, even if computing them
    again could give others (sketches depend on the order in which partial
    results are merged).
    """
    path = table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
