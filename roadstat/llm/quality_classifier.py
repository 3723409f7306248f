"""Document quality by the votes of the nearest labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstat.llm.quality_rules import repeated_words
from roadstat.llm.tables import in_small_batches
from roadstat.llm.words import text_slices, word_blocks
from roadstat.sources.tables import table_location

SAMPLE = 4096  # labelled documents that vote, at most
TERM_BITS = 11  # hashed byte triples make 2 ** TERM_BITS terms
DIMENSIONS = 32  # of the latent space
NEIGHBOURS = 15
SHARPNESS = 8  # power of the cosine that weights a vote
CUTOFF = 0.7  # score from which on a document counts as good


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed byte triples, and of bytes in repeated words, for blocks of whole texts."""
    terms = 1 << TERM_BITS
    for block in word_blocks(texts):
        data = np.concatenate([block.data, [0, 0]]).astype(np.uint32)
        triple = data[:-2] * np.uint32(961) + data[1:-1] * np.uint32(31) + data[2:]
        triple = (triple * np.uint32(2654435761)) >> np.uint32(32 - TERM_BITS)
        counts = np.zeros((block.rows, terms + 1), dtype=np.float32)
        for row, (first, last) in enumerate(zip(block.offsets, block.offsets[1:])):
            counts[row, :terms] = np.bincount(triple[first:max(first, last - 2)], minlength=terms)
        counts[:, terms] = 6 * repeated_words(block)  # about as many bytes
        yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourModel:
    """Labelled documents in a latent space found by a truncated singular value decomposition."""

    def __init__(self, counts: np.ndarray, good: np.ndarray):
        self.good = good.astype(np.float32)
        self.weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.3).astype(np.float32)
        terms = _unit(np.sqrt(counts) * self.weights)
        start = np.random.default_rng(0).normal(size=(terms.shape[1], DIMENSIONS + 16)).astype(np.float32)
        basis = np.linalg.qr(terms.T @ (terms @ start))[0]
        for _ in range(3):  # power iterations sharpen the leading directions
            basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
        self.axes = (basis @ np.linalg.svd(terms @ basis, full_matrices=False)[2].T)[:, :DIMENSIONS]
        self.vectors = self.project(counts)

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.sqrt(counts) * self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of good documents among the nearest, weighted by similarity; 0.5 if none is similar."""
        if not len(self.good):
            return np.full(len(counts), 0.5)
        cosines = self.project(counts) @ self.vectors.T
        nearest = min(NEIGHBOURS, len(self.good))
        chosen = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        votes = np.maximum(np.take_along_axis(cosines, chosen, axis=1), 0).astype(np.float64) ** SHARPNESS
        return ((votes * self.good[chosen]).sum(axis=1) + 1e-6) / (votes.sum(axis=1) + 2e-6)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourModel:
    """Fit the model on ``labels`` (``doc_id, quality``), at most ``sample`` rows chosen by a hash of the id."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null") \
        .select(F.col("doc_id").cast("long"), F.col("quality").cast("int")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def count(batches):
        for batch in text_slices(batches):
            counts = [row.astype(np.float16).tobytes() for block in term_counts(batch.column("text"))
                      for row in np.sqrt(block)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"),
                                              pa.array(counts, pa.binary())], names=["doc_id", "quality", "roots"])

    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text") \
        .mapInArrow(count, "doc_id long, quality int, roots binary").toArrow().sort_by([("doc_id", "ascending")])
    roots = np.frombuffer(b"".join(rows["roots"].to_pylist()), dtype=np.float16).astype(np.float32)
    return NeighbourModel(np.square(roots.reshape(-1, (1 << TERM_BITS) + 1)), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add ``score`` (0 to 1, high is good) and ``predicted`` (1 from ``CUTOFF`` on) to every document.

    Only the whole text is looked at.  Null and empty texts score 0.5.  All
    other columns stay; own columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the constants above only
    docs = in_small_batches(docs).drop("score", "predicted")
    text = docs.columns.index("text")

    def score(batches):
        for batch in text_slices(batches, text):
            scores = np.concatenate([shared.value.score(counts) for counts in term_counts(batch.column(text))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()),
                                              pa.array((scores >= CUTOFF).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(score, T.StructType([*docs.schema, *added]))


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """A quarter of the documents, whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels`` that are not held out."""
    docs = spark.read.parquet(table_location(folder, "documents"))
    labels = spark.read.parquet(table_location(folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), fit(docs, labels.where(~is_held_out()))) \
        .select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
