"""Ranked search of all documents for a set of items, with bit-sliced signatures.

Every document gets a Bloom filter of its terms and of how often they occur.
The filters of documents of like size form a matrix of bits with one row per
place and one column per document, so the rows of a term show at once all
documents that may hold it.  A filter can only overstate a document's terms:
the weights of those that it shows sum to a bound that the true score never
exceeds.  Documents whose bound is below the scores already reached are left
out, all others are scored exactly from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import mix, text_slices, word_blocks
from roadstat.sources.tables import table_location

TOP = 10  # documents returned for an item
ITEMS = 1024  # items searched for at once
PLACES = 5  # bits that a filter sets for each entry
ENTRY_BITS = 10  # least size of a filter for each entry
MATRIX_BITS = 1 << 22  # bits of one matrix, if it holds more than eight documents
CELLS = 1 << 21  # numbers held at once while bounds are summed
LENGTH_WEIGHT = 75  # per cent of the length norm that depend on a document's length
# A filter tells apart whether a term occurs at least so many times.
STEPS = np.array([1, 2, 3] + [n << i for i in range(1, 40) for n in (2, 3)], dtype=np.int64)

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each text's distinct terms, A to Z in lower case, and their numbers."""
    for block in word_blocks(texts, lower=True, between=BETWEEN_TERMS):
        hashes = block.hashes()
        for first, last in zip(block.bounds, block.bounds[1:]):
            yield np.unique(hashes[first:last], return_counts=True)


def places(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits of a filter of ``width`` bits, a power of two, that each entry sets."""
    first, step = entries >> np.uint64(32), entries | np.uint64(1)
    found = (first[:, None] + step[:, None] * np.arange(PLACES, dtype=np.uint64)) & np.uint64(width - 1)
    return found.astype(np.int64)


def entries_of(terms: np.ndarray, step: int | np.ndarray) -> np.ndarray:
    """What a filter stores for terms that occur at least ``STEPS[step]`` times."""
    return mix(terms + np.asarray(step).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class SignatureMatrix:
    """Collects documents whose filters have the same width."""

    width: int
    ids: list[int | None] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    entries: list[np.ndarray] = field(default_factory=list)

    def add(self, doc_id: int | None, length: int, entries: np.ndarray) -> bool:
        """Whether the matrix is full now."""
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.entries.append(entries)
        return len(self.ids) % 8 == 0 and len(self.ids) * self.width >= MATRIX_BITS

    def rows(self) -> bytes:
        bits = np.zeros((self.width, len(self.ids)), dtype=bool)
        for column, entries in enumerate(self.entries):
            bits[places(entries, self.width).ravel(), column] = True
        return np.packbits(bits, axis=1).tobytes()


def document_signatures(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Signature matrices of all documents that have terms, and counts of documents per term.

    A row is either a matrix (``width, ids, lengths, bits``) or holds, for one
    task, how many of its documents have each term of the ``vocabulary``.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batch(width=None, ids=None, lengths=None, bits=None, holders=None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([width], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
            pa.array([lengths], pa.list_(pa.int64())), pa.array([bits], pa.binary()),
            pa.array([holders], pa.list_(pa.int64()))], names=["width", "ids", "lengths", "bits", "holders"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices: dict[int, SignatureMatrix] = {}
        holders = np.zeros(len(wanted.value) + 1, dtype=np.int64)
        for part in text_slices(batches):
            for doc_id, (terms, counts) in zip(part.column("doc_id").to_pylist(), term_counts(part.column("text"))):
                if not len(terms):
                    continue
                holders[find(wanted.value, terms)] += 1
                reached = np.searchsorted(STEPS, counts, side="right")
                term = np.repeat(np.arange(len(terms)), reached)
                step = np.arange(len(term)) - np.repeat(np.cumsum(reached) - reached, reached)
                width = max(64, 1 << math.ceil(math.log2(ENTRY_BITS * len(term))))
                matrix = matrices.setdefault(width, SignatureMatrix(width))
                if matrix.add(doc_id, int(counts.sum()), entries_of(terms[term], step)):
                    yield batch(width, matrix.ids, matrix.lengths, matrix.rows())
                    del matrices[width]
        for width, matrix in matrices.items():
            yield batch(width, matrix.ids, matrix.lengths, matrix.rows())
        yield batch(holders=holders[:-1])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "width long, ids array<long>, lengths array<long>, bits binary, holders array<long>")


def find(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Place of each term in the sorted vocabulary; one past its end if it isn't there."""
    at = np.searchsorted(vocabulary, terms)
    return np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms, at, len(vocabulary))


@dataclass
class ItemTerms:
    """The terms of some items, with what the corpus says about their weight."""

    vocabulary: np.ndarray  # sorted hashes
    terms: np.ndarray  # of all items one after the other, repeats included, as places in the vocabulary
    begins: np.ndarray  # first term of each item
    weights: np.ndarray | None = None
    documents: int = 0
    total_length: int = 0

    @classmethod
    def of(cls, texts: list[str]) -> ItemTerms:
        """Every text must have a term."""
        found = [np.repeat(*pair) for pair in term_counts(pa.array(texts, pa.string()))]
        vocabulary, terms = np.unique(np.concatenate(found), return_inverse=True)
        return cls(vocabulary, terms, np.cumsum([0, *map(len, found[:-1])]))

    def weigh(self, holders: np.ndarray, documents: int, total_length: int) -> None:
        """Give terms in few documents a high weight."""
        self.documents, self.total_length = documents, total_length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                                 for n in holders.tolist()], dtype=np.int64)

    def parts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What terms add to the score of documents that have them ``count`` times."""
        norm = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * length * self.documents // self.total_length
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm))

    def sums(self, parts: np.ndarray) -> np.ndarray:
        """Scores of all items (rows) for documents (columns), given the parts of the vocabulary's terms."""
        step = max(1, CELLS // max(1, parts.shape[1]))
        scores = np.zeros((len(self.begins), parts.shape[1]), dtype=np.int64)
        first = 0
        while first < len(self.begins):
            last = max(first + 1, int(np.searchsorted(self.begins, self.begins[first] + step, side="right")) - 1)
            end = self.begins[last] if last < len(self.begins) else len(self.terms)
            scores[first:last] = np.add.reduceat(parts[self.terms[self.begins[first]:end]],
                                                 self.begins[first:last] - self.begins[first], axis=0)
            first = last
        return scores

    def bounds(self, width: int, lengths: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """The highest scores that the documents of a signature matrix can have."""
        count = np.zeros((len(self.vocabulary), len(lengths)), dtype=np.int64)
        left = np.arange(len(self.vocabulary))
        shown = np.full((len(left), bits.shape[1]), 255, dtype=np.uint8)
        for step in range(len(STEPS) - 1):
            where = places(entries_of(self.vocabulary[left], step), width)
            for place in where.T:
                shown &= bits[place]
            some = shown.any(axis=1)
            left, shown = left[some], shown[some]
            if not len(left):
                break
            row, column = np.nonzero(np.unpackbits(shown, axis=1, count=len(lengths)))
            count[left[row], column] = STEPS[step + 1] - 1
        term, column = np.nonzero(count)
        count[term, column] = self.parts(term, np.minimum(count[term, column], lengths[column]), lengths[column])
        return self.sums(count)


def _matrices(batches: Iterable[pa.RecordBatch], items: ItemTerms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of documents and their bounds, a few documents at a time."""
    columns = max(8, CELLS // len(items.vocabulary) // 8 * 8)
    for batch in batches:
        for row in range(batch.num_rows):
            width = batch.column("width")[row].as_py()
            ids = batch.column("ids")[row].values
            ids = np.where(ids.is_null(), -1, ids.fill_null(-1)), np.asarray(ids.is_valid())
            lengths = batch.column("lengths")[row].values.to_numpy()
            bits = np.frombuffer(batch.column("bits")[row].as_buffer(), dtype=np.uint8).reshape(width, -1)
            for first in range(0, len(lengths), columns):
                some = slice(first, first + columns)
                bounds = items.bounds(width, lengths[some], bits[:, first // 8:(first + columns) // 8])
                yield ids[0][some][ids[1][some]], bounds[:, ids[1][some]]


def highest_bounds(signatures: DataFrame, items: ItemTerms, top: int) -> DataFrame:
    """For every item the documents with the highest bounds of each task: ``item, doc_id, bound``."""
    shared = signatures.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        count = len(shared.value.begins)
        ids, best = np.zeros((count, 0), np.int64), np.zeros((count, 0), np.int64)
        for doc_ids, bounds in _matrices(batches, shared.value):
            ids = np.concatenate([ids, np.broadcast_to(doc_ids, bounds.shape)], axis=1)
            best = np.concatenate([best, bounds], axis=1)
            if best.shape[1] > top:
                kept = np.argpartition(-best, top - 1, axis=1)[:, :top]
                ids, best = np.take_along_axis(ids, kept, axis=1), np.take_along_axis(best, kept, axis=1)
        item, column = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(ids[item, column]),
                                          pa.array(best[item, column])], names=["item", "doc_id", "bound"])

    return signatures.mapInArrow(search, "item int, doc_id long, bound long")


def not_excluded(signatures: DataFrame, items: ItemTerms, least: np.ndarray) -> DataFrame:
    """``doc_id`` of all documents whose bound reaches the ``least`` useful score of an item."""
    shared = signatures.sparkSession.sparkContext.broadcast((items, least))

    def search(batches):
        for doc_ids, bounds in _matrices(batches, shared.value[0]):
            reached = (bounds >= shared.value[1][:, None]).any(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[reached])], names=["doc_id"])

    return signatures.mapInArrow(search, "doc_id long")


def exact_scores(docs: DataFrame, items: ItemTerms, least: np.ndarray) -> DataFrame:
    """``item, doc_id, score`` of documents that score at least ``least`` for an item."""
    shared = docs.sparkSession.sparkContext.broadcast((items, least))

    def score(batches):
        items, least = shared.value
        for batch in text_slices(batches):
            found = []
            for doc_id, (terms, counts) in zip(batch.column("doc_id").to_pylist(), term_counts(batch.column("text"))):
                term = find(items.vocabulary, terms)
                known = term < len(items.vocabulary)
                parts = np.zeros((len(items.vocabulary), 1), dtype=np.int64)
                parts[term[known], 0] = items.parts(term[known], counts[known], counts.sum())
                scores = items.sums(parts)[:, 0]
                found += [(item, doc_id, scores[item]) for item in np.flatnonzero(scores >= least)]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in
                                              enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                             names=["item", "doc_id", "score"])

    return docs.mapInArrow(score, "item int, doc_id long, score long")


def best_of(scores: DataFrame, key: str, top: int, by: str = "score") -> DataFrame:
    """The ``top`` documents of each ``key`` with their ``rank``; equal ones by id, and each id once."""
    order = Window.partitionBy(key).orderBy(F.desc(by), "doc_id")
    return scores.groupBy(key, "doc_id").agg(F.max(by).alias(by)) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_block(docs: DataFrame, texts: list[str], top: int = TOP) -> DataFrame:
    """``item, doc_id, score`` with at least the ``top`` best documents of every text, by its place in the list."""
    items = ItemTerms.of(texts)
    index = stored(document_signatures(docs, items.vocabulary), "signatures")
    signatures = index.where("width is not null")
    size = signatures.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"),
                                                                      lambda a, b: a + b))).first()
    holders = np.zeros(len(items.vocabulary), dtype=np.int64)
    counted = index.select(F.posexplode("holders").alias("term", "n")).where("n > 0").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    holders[counted["term"].to_numpy()] = counted["n"].to_numpy()
    items.weigh(holders, size[0] or 0, size[1] or 1)

    texts_of = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    least = np.ones(len(texts), dtype=np.int64)
    likely = stored(best_of(highest_bounds(signatures, items, top), "item", top, "bound").select("doc_id").distinct(),
                    "likely")  # at most ``top`` for each item, so small enough to broadcast
    reached = best_of(exact_scores(texts_of.join(F.broadcast(likely), "doc_id", "left_semi"), items, least),
                      "item", top).where(F.col("rank") == top).toArrow()
    least[reached["item"].to_numpy()] = reached["score"].to_numpy()

    possible = stored(not_excluded(signatures, items, least).distinct(), "possible")
    return exact_scores(texts_of.join(possible, "doc_id", "left_semi"), items, least)


def _blocks(items: DataFrame, size: int) -> Iterator[list]:
    """Items that have a term, ``size`` at a time."""
    block = []
    for row in items.where(r"text rlike '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]'").toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, block: int = ITEMS) -> DataFrame:
    """Find the ``top`` documents of every item by the BM25 formula in whole numbers.

    Returns ``item_id, rank, doc_id, score`` for scores above 0, equal scores by
    id.  ``block`` items are searched for at once; each further block reads the
    documents again.  A null or empty text has no terms: such items find
    nothing, such documents are never found and don't count.  Documents without
    an id count but aren't returned.  Of rows that repeat an id, the one with the
    highest score is taken, for documents as for items.  Other columns are ignored.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for rows in _blocks(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct(), block):
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "item int, item_id long")
        scores = search_block(docs, [row.text for row in rows], top)
        found = found.unionByName(stored(scores.join(F.broadcast(names), "item").drop("item"), "scores"))
    return best_of(found, "item_id", top).select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the ``documents`` table for every row of ``benchmark``."""
    return ranked_search(*(spark.read.parquet(table_location(folder, name)) for name in ("documents", "benchmark")))
