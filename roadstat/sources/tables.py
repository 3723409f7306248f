"""Named tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SPLIT_BYTES = 8 << 20  # of a table's files that one task reads
BATCH_BYTES = 256 << 20  # of new files that a stream takes up in one batch, or one file


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one table; Spark prunes columns and pushes filters into it.

    From now on in this session, tasks read small parts of files.  These tables
    pack a million rows into a few megabytes, and a task that looks for equal
    rows holds all its distinct rows in memory.  A row group is never divided.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    return spark.read.parquet(table_location(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a table as a stream of its files; new files arrive as new batches.

    A batch takes up ``max_files_per_trigger`` files, or about ``batch_bytes``,
    so that a large table does not become one batch that tasks must hold.

    The table may be one file or a folder of part files; both are matched by
    a glob so that the file source accepts either.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def files_key(df: DataFrame) -> tuple:
    """Identifies the files that a table is read from, by their names, sizes and times.

    It changes when any of them is added, removed or replaced.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(20,0)")).cast("string")).first())
