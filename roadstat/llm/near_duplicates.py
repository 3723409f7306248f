"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function gives every shingle of a document a value; the smallest
``SKETCH`` values are the document's sketch.  Inverted lists of the retained
values bring documents together, the sketch of two documents' union estimates
their similarity, and the full shingle sets confirm it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.components import connected_components
from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import shingle_hashes, text_slices, word_blocks
from roadstat.sources.tables import table_location

WIDTH = 5  # words in a shingle
SKETCH = 64  # values kept of each document
PERCENT = 85  # documents are linked from this similarity on
DEVIATIONS = 4  # standard deviations that a sketch may err before a link is missed
WIDER = 1.5  # the estimate may err by so many times more, as it comes on top of the candidate lists
BLOCK = 512  # documents compared with as many others in one task
BLOCK_SHINGLES = 1 << 20  # shingles of such documents together, so that long documents fit into memory as well
FILTER_BITS = 1 << 25  # size of the table that preselects documents to read again


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A to Z in lower case."""
    for block in word_blocks(texts, lower=True):
        words = block.hashes()
        for first, last in zip(block.bounds, block.bounds[1:]):
            yield np.unique(shingle_hashes(words[first:last], width))


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sketch_documents(docs: DataFrame, width: int = WIDTH, size: int = SKETCH) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch`` of every document; equal sets have equal ids."""

    def sketch(batches):
        for batch in text_slices(batches):
            counts, digests, kept = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                counts.append(len(shingles))
                digests.append(_digest(shingles))
                kept.append(shingles[:size].copy())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum([len(s) for s in kept])]).astype(np.int32),
                    np.concatenate([*kept, np.empty(0, np.uint64)]).view(np.int64)),
            ], names=["doc_id", "n_shingles", "set_id", "sketch"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def _least_overlap(percent: int, size: int, deviations: float) -> Column:
    """How many retained values a document shares at least with any similar one.

    A full set shares its part of ``percent``, without what the other's sketch
    may have dropped.  Of a sketch, less may be shared by chance; the allowance
    covers ``deviations`` standard deviations.
    """
    share = percent / 100
    n = F.col("n_shingles")
    dropped = F.greatest(F.floor(n * 100 / percent) - size, F.lit(0))
    return F.when(n <= size, F.ceil(n * percent / 100) - dropped) \
        .otherwise(math.floor(size * share - deviations * math.sqrt(size * share * (1 - share))))


def candidate_groups(sets: DataFrame, percent: int = PERCENT, size: int = SKETCH,
                     deviations: float = DEVIATIONS) -> DataFrame:
    """Group together the sets that may be similar: ``doc_id, group, members, group_shingles``.

    ``members`` and ``group_shingles`` count those of the whole group.

    A set enters the inverted lists of its rarest retained values only, so
    passages that very many documents share bring nobody together.  Two sets
    that share none of these values cannot be similar.
    """
    values = sets.select("doc_id", _least_overlap(percent, size, deviations).alias("overlap"),
                         F.explode("sketch").alias("value"))
    repeated = values.groupBy("value").count().where("count > 1")
    shared = values.join(repeated, "value").groupBy("doc_id", "overlap") \
        .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("values"))
    length = F.greatest(F.size("values") - F.col("overlap") + 1, F.lit(0)).cast("int")
    lists = stored(shared.select("doc_id", F.explode(F.slice("values", F.lit(1), length)).alias("entry"))
                   .select("doc_id", F.col("entry.value").alias("value")), "sketch-lists")
    first = lists.groupBy("value").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = stored(connected_components(lists.join(first, "value").select("a", F.col("doc_id").alias("b"))),
                    "candidate-groups")
    members = groups.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "n_shingles"), "doc_id")
    sizes = members.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("group_shingles"))
    return groups.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("group"),
                                                  "members", "group_shingles")


def _bit_table(ids: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for the hash of every id."""
    bit = _bit(F.col("doc_id"))
    words = ids.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _bit(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def full_sets(docs: DataFrame, wanted: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, shingles`` of the wanted documents, and of a few others that a join must remove.

    A bit table selects the documents, which saves shuffling the texts that
    nobody asks for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_bit_table(wanted))

    def read(batches):
        for batch in text_slices(batches):
            at = batch.column("bit").to_numpy()
            hit = (shared.value[at // 32] >> (at % 32).astype(np.uint32)) & 1
            batch = batch.filter(pa.array(hit.astype(bool)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)],
                                                  pa.binary())], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null") \
        .select("doc_id", "text", _bit(F.col("doc_id")).alias("bit")).mapInArrow(read, "doc_id long, shingles binary")


def _estimates(sketch: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    """Similarity of one sketch to each of some others, from the sketch of their union.

    Sketches are padded with the largest value.  Every value of ``others``
    gets its place in the sorted union; the shared ones among the union's
    smallest ``size`` values give the estimate.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    place = np.searchsorted(sketch, others)
    common = (sketch[np.minimum(place, size - 1)] == others) & (others != empty)
    before = np.cumsum(common, axis=1) - common
    place = place + np.arange(size) - before
    union = (sketch != empty).sum() + (others != empty).sum(axis=1) - common.sum(axis=1)
    return (common & (place < size)).sum(axis=1) / np.minimum(union, size)


def linked_within(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int = PERCENT,
                  size: int = SKETCH, deviations: float = DEVIATIONS) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` sets, as few as connect all that are similar."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.full((len(sets), size), 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    for row, s in enumerate(sets):
        sketches[row, :min(size, len(s))] = s[:size]
    share = percent / 100
    least = share - WIDER * deviations * math.sqrt(share * (1 - share) / size)
    label, links = np.arange(len(sets)), []
    for a in np.flatnonzero(left):
        others = np.flatnonzero(right & (label != label[a]) & (100 * np.minimum(sizes, sizes[a])
                                                              >= percent * np.maximum(sizes, sizes[a])))
        if not len(others):
            continue
        for b in others[_estimates(sketches[a], sketches[others], size) >= least]:
            if label[b] != label[a]:
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    links.append((a, b))
                    label[label == label[b]] = label[a]
    return links


def similar_links(docs: DataFrame, groups: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                  size: int = SKETCH, deviations: float = DEVIATIONS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all similar documents within each candidate group.

    A group is cut into blocks of about ``block`` documents, or fewer if they
    are long, and every pair of blocks is compared by itself, so a group of
    any size is compared whole.
    """

    def compare(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows["shingles"]]
        own, low, high = rows["block"].to_numpy(), rows["low"][0].as_py(), rows["high"][0].as_py()
        links = linked_within(sets, own == low, own == high, percent, size, deviations)
        ids = rows["doc_id"].to_numpy()
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    blocks = F.greatest(F.ceil(F.col("members") / block), F.ceil(F.col("group_shingles") / BLOCK_SHINGLES)).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return full_sets(docs, groups, width).join(groups, "doc_id") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks).cast("int")).withColumn("other", other) \
        .select("doc_id", "shingles", "group", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high")) \
        .groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, size: int = SKETCH,
                    deviations: float = DEVIATIONS, block: int = BLOCK) -> DataFrame:
    """Find the groups of near-duplicate documents; one document of each is kept.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent.  Words are split at
    ASCII white space, with A to Z in lower case; a text with fewer words is
    one shingle.  Documents without words are linked with nothing.

    Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept``
    (whether that is the document itself).  A document without an id is kept
    and has no component; rows that repeat an id get the same answer.
    """
    sketches = stored(sketch_documents(docs, width, size), "sketches")
    copies = stored(sketches.where("doc_id is not null and set_id is not null").groupBy("set_id")
                    .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")).select("set_id", "first.*"),
                    "equal-sets")
    distinct = copies.drop("set_id")
    groups = candidate_groups(distinct, percent, size, deviations)
    links = similar_links(docs, groups, width, percent, size, deviations, block)
    found = connected_components(links).withColumnRenamed("node", "first_id")
    component = copies.select("set_id", F.col("doc_id").alias("first_id")).join(found, "first_id", "left") \
        .select("set_id", F.coalesce("component", "first_id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(component, "set_id", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                .alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_location(folder, "documents")))
