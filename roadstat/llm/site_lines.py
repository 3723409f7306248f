"""Removal of boilerplate lines by the number of sites that they spread over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.tables import stored
from roadstat.sources.tables import table_location

SITES = 10  # distinct sites from which on a line is boilerplate
ERROR = 0.1  # relative standard deviation of the sketches
MARGIN = 3  # standard deviations around SITES within which sites are counted exactly
# All characters that Unicode counts as white space.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def spread_lines(lines: DataFrame, sites: int = SITES, error: float = ERROR, margin: float = MARGIN) -> DataFrame:
    """Lines of at least ``sites`` distinct sites: ``line_id, first_doc``.

    A HyperLogLog sketch of each line's sites is merged by aggregation.  Only
    lines whose estimate is near the threshold are counted exactly.
    """
    low, high = sites * (1 - margin * error), sites * (1 + margin * error)
    estimates = stored(lines.groupBy("line_id").agg(F.approx_count_distinct("source", error).alias("sites"),
                                                    F.min("doc_id").alias("first_doc"))
                       .where(F.col("sites") >= low), "line-spread")
    near = estimates.where(F.col("sites") <= high).select("line_id")
    exact = lines.join(near, "line_id", "left_semi").select("line_id", "source").distinct() \
        .groupBy("line_id").agg(F.count("source").alias("exact"))
    return estimates.join(exact, "line_id", "left").where(F.coalesce("exact", "sites") >= sites) \
        .select("line_id", "first_doc")


def remove_spread_lines(docs: DataFrame, sites: int = SITES, error: float = ERROR,
                        margin: float = MARGIN) -> DataFrame:
    """Remove lines that stand on many sites from all documents but the first that has them.

    A site is a value of ``source``; null counts as none.  Lines are split at
    line feeds and compared without white space at their ends; empty lines
    stay.  The first document is the one with the smallest id.

    Returns all columns of ``docs`` with the remaining ``text`` (an empty text
    if no line is left, null if it was null), and ``n_removed``.  A document
    without an id keeps all its lines.  Rows that repeat an id lose the same
    line positions.
    """
    line = F.btrim(F.col("line"), F.lit(BLANKS))
    lines = docs.select("doc_id", "source", F.posexplode(F.split("text", "\n")).alias("at", "line")) \
        .where(F.col("doc_id").isNotNull() & (line != "")) \
        .select("doc_id", "source", "at", F.xxhash64(line, F.length(line)).alias("line_id"))
    lines = stored(lines, "lines")
    spread = "spread_lines"
    while spread in docs.columns:
        spread += "_"
    gone = lines.join(spread_lines(lines, sites, error, margin), "line_id").where("doc_id > first_doc") \
        .groupBy("doc_id").agg(F.collect_set("at").alias(spread))
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(spread, at))
    return docs.join(gone, "doc_id", "left") \
        .withColumn("text", F.when(F.col(spread).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))) \
        .withColumn("n_removed", F.coalesce(F.size(spread), F.lit(0))).drop(spread)


def site_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without lines that stand on many sites."""
    return remove_spread_lines(spark.read.parquet(table_location(folder, "documents"))) \
        .select("doc_id", "text", "n_removed")
