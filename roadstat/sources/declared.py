"""The modelling panel as a named table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstat.schema import PANEL_COLUMNS, RATE

TEXT_COLUMNS = ("date_str",)


def panel_schema() -> T.StructType:
    """Declared schema: counts and codes bigint, date text, rate double."""
    fields = []
    for name in PANEL_COLUMNS:
        if name in TEXT_COLUMNS:
            dtype = T.StringType()
        elif name == RATE:
            dtype = T.DoubleType()
        else:
            dtype = T.LongType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def create_declared_table(spark: SparkSession, name: str, location: str,
                          schema: T.StructType | None = None) -> None:
    """Create an empty named parquet table with the declared columns."""
    schema = schema or panel_schema()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


def load_declared_table(spark: SparkSession, df: DataFrame, name: str, location: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Create the named table, load every row of ``df`` into it, read it back.

    Columns are matched by name and cast to the declared types; the source
    data is only read.
    """
    schema = schema or panel_schema()
    create_declared_table(spark, name, location, schema)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(name)
    return spark.table(name)
