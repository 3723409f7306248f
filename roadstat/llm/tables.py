"""Intermediate tables on shared storage, so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadstat.session import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet in the shared work folder and read it back."""
    spark = df.sparkSession
    path = table_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Hand rows to Python tasks 500 at a time, from now on in this session.

    Spark's default of 10,000 rows suits numbers; as many long texts would not
    fit into the memory of a task.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    return texts
