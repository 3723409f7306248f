"""Repeated CSV deliveries under one schema, inferred from the first file and kept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators.cleaning import infer_column_types
from roadstat.sources.csv import read_text_csv


def stored_schema(spark: SparkSession, path: str, first_file: str) -> dict[str, str]:
    """Types by column name, read from ``path``; inferred from ``first_file`` and stored there if there are none yet."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        text = read_text_csv(spark, first_file)
        place = F.array_position(F.array(*[F.lit(c) for c in text.columns]), F.col("column_name")).alias("place")
        infer_column_types(text).select(place, "column_name", "inferred_type").coalesce(1).write.parquet(path)
        rows = spark.read.parquet(path)
    return {r["column_name"]: r["inferred_type"] for r in rows.orderBy("place").collect()}


def typed(name: str, data_type: str) -> Column:
    """A text column in its stored type: ``1471.0`` is a whole number, text that doesn't fit becomes null."""
    value = F.col(f"`{name}`")
    if data_type == "bigint":
        number = value.try_cast("decimal(38,6)")
        value = F.coalesce(value.try_cast("bigint"), F.when(number == F.floor(number), number).try_cast("bigint"))
    return value.try_cast(data_type).alias(name)


def schema_differences(text: DataFrame, headers: Mapping[int, Sequence[str]], schema: Mapping[str, str]) -> DataFrame:
    """``year, column_name, stored_type, file_type, n_values`` for every column that differs from the schema.

    ``text`` holds the rows of all files with their ``file_year``, ``headers`` the
    columns of each file.  A column differs if only the file or only the schema
    has it, or if its values, if any, have another type.
    """
    columns = [(year, c, schema.get(c), c in header) for year, header in headers.items()
               for c in dict.fromkeys([*schema, *header])]
    expected = text.sparkSession.createDataFrame(
        columns, "file_year int, column_name string, stored_type string, present boolean")
    found = infer_column_types(text, ["file_year"])
    differs = F.expr("not present or stored_type is null or (n_values > 0 and stored_type <> inferred_type)")
    return expected.join(found, ["file_year", "column_name"], "left").where(differs).select(
        F.col("file_year").alias("year"), "column_name", "stored_type",
        F.when(F.col("present"), F.coalesce("inferred_type", F.lit("string"))).alias("file_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"))


def load_yearly_files(spark: SparkSession, paths: Mapping[int, str], out_dir: str) -> DataFrame:
    """Load CSV files, one per year, into one table and report where later files differ from the first.

    The table ``out_dir/table`` has the columns and types of the first file ever
    loaded to ``out_dir``: a column that a file lacks is null, one that it adds is left
    out.  Columns are found by name, and ``file_year`` says where a row is from.
    Files of further years can be added by later calls.
    """
    years = sorted(paths)
    schema = stored_schema(spark, f"{out_dir}/schema", paths[years[0]])
    files = {year: read_text_csv(spark, paths[year]) for year in years}
    text = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.withColumn("file_year", F.lit(year)) for year, df in files.items()])
    text.select("file_year", *[typed(c, t) if c in text.columns else F.lit(None).cast(t).alias(c)
                               for c, t in schema.items()]) \
        .write.mode("append").partitionBy("file_year").parquet(f"{out_dir}/table")
    return schema_differences(text, {year: df.columns for year, df in files.items()}, schema)
