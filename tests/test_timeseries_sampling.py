import datetime as dt

import pytest
from pyspark.sql import functions as F


def test_percent_rank_within_matches_window(spark):
    from pyspark.sql import Window

    from roadstat.operators.ranking import percent_rank_within

    df = spark.range(3000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 101).cast("double").alias("v"),
                                  F.col("id"))
    df = df.unionByName(spark.createDataFrame([(9, 1.0, -1)], "g long, v double, id long"))  # a group of one
    want = df.withColumn("p", F.percent_rank().over(Window.partitionBy("g").orderBy("v")))
    got = percent_rank_within(df, "g", "v", "p", slices=7)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.select(*got.columns).collect())
