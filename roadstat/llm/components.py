"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstat.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the links, to see that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the links ``(a, b)``.

    Alternates two steps that keep the components as they are: every node
    hands its smallest neighbour to its larger neighbours, then to its
    smaller ones.  The links end as one star around the smallest node of each
    component, after a number of rounds that grows with the logarithm of the
    graph.  Each round only groups and joins, so no component has to fit
    into one task, and the links of a round are stored before the next.

    Returns ``(node, component)``.  Links with a null end and links from a
    node to itself are ignored.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a is not null and b is not null and a <> b").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        links = stored(larger.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
