"""Delimited text: cleaned ingest, inferred ingest and the CSV sink.

Published tables arrive as CSV with a byte-order mark, quoted headers,
thousands separators and a range of missing-value tokens.  The clean reader
reads every column as text (so nothing is lost to a failed inference) and
then parses the named count columns with :func:`parse_count`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.functions.counts import parse_count


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header, every column as text; a leading BOM is dropped.

    A quote inside a quoted value is doubled.  ``multi_line`` reads values with
    line breaks, at the price that a file is no longer split over tasks.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("encoding", "UTF-8").option("escape", '"').option("multiLine", multi_line).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    renamed = [c.lstrip("\ufeff").strip().strip('"') for c in df.columns]
    return df.toDF(*renamed)


def read_clean_csv(spark: SparkSession, path: str, count_columns: Iterable[str],
                   lower_case: bool = True, multi_line: bool = False) -> DataFrame:
    """Read CSV and parse the count columns to bigint (nulls for NA tokens)."""
    df = read_text_csv(spark, path, multi_line)
    if lower_case:
        df = df.toDF(*[c.lower() for c in df.columns])
    counts = set(count_columns)
    return df.select(*[parse_count(c).alias(c) if c in counts else F.col(c) for c in df.columns])


def read_inferred_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV with a header and an inferred (or given) schema."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write CSV part files with a header row, one file per partition."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
