"""Removal of passages that repeat across documents, by runs of sentences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import WordBlock, byte_column, run_hashes, text_slices, word_blocks
from roadstat.sources.tables import table_location

RUN = 3  # consecutive sentences that are hashed together
LONGEST = 12  # longer sentences are cut
NEAR = 3  # a long sentence is cut at words whose hash is the smallest among so many on either side
FEWEST = 10  # words that a run must have, so that stock phrases don't count

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def sentence_starts(block: WordBlock, words: np.ndarray, longest: int = LONGEST, near: int = NEAR) -> np.ndarray:
    """Indexes of the words that begin a sentence or a part of a long one.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, at a line
    feed or with the text.  One of more than ``longest`` words is cut before
    words whose hash (``words``) is smaller than those of their neighbours, so
    equal passages are cut alike wherever they begin.  Parts that are still
    too long, as in a text that repeats one word, are cut every ``longest`` words.
    """
    if not len(block.starts):
        return np.empty(0, dtype=np.int64)
    lines = np.concatenate([[0], np.cumsum(block.data == 10)])[block.starts]
    first = np.ones(len(block.starts), dtype=bool)
    first[1:] = _ENDS[block.data[block.ends[:-1] - 1]] | (lines[1:] != lines[:-1])
    first[block.bounds[:-1][block.bounds[:-1] < len(first)]] = True
    sentences = np.flatnonzero(first)
    lengths = np.diff(sentences, append=len(first))
    padded = np.zeros(len(first) + 2 * near, dtype=np.uint64)
    own = padded[near:near + len(first)]
    own[:] = np.where(first, np.uint64(0), words)  # no cut is near the ends of a sentence
    lowest = np.repeat(lengths > longest, lengths)
    for i in range(1, near + 1):
        lowest &= (own < padded[near - i:len(padded) - near - i]) & (own <= padded[near + i:len(padded) - near + i])
    first |= lowest
    at = np.arange(len(first))
    since = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.flatnonzero(since % longest == 0)


def sentence_runs(block: WordBlock, run: int, longest: int, fewest: int):
    """For each text: the words that begin its sentences, and a hash of each run of sentences.

    A text with fewer than ``run`` sentences has one run.  The hash of a run
    with fewer than ``fewest`` words is 0.
    """
    words = block.hashes()
    starts = sentence_starts(block, words, longest)
    cuts = np.searchsorted(starts, block.bounds)
    for row in range(block.rows):
        own = starts[cuts[row]:cuts[row + 1]]
        edges = np.append(own, block.bounds[row + 1])
        size = min(run, len(own))
        first, last = edges[:len(edges) - size], edges[size:]
        if not size:
            first = last = own
        hashes = run_hashes(words[block.bounds[row]:block.bounds[row + 1]], first - block.bounds[row],
                            last - block.bounds[row])
        yield own, size, np.where(last - first >= fewest, hashes, np.uint64(0))


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Whether each run already stands earlier in the same text."""
    again = np.ones(len(hashes), dtype=bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    return again & (hashes != 0)


def repeated_runs(docs: DataFrame, run: int = RUN, longest: int = LONGEST, fewest: int = FEWEST) -> DataFrame:
    """``doc_id, runs``: which sentence runs of a document also stand in one with a smaller id."""

    def hash_runs(batches):
        for batch in text_slices(batches):
            values, places, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [0]
            for block in word_blocks(batch.column("text"), lower=True):
                for _, _, hashes in sentence_runs(block, run, longest, fewest):
                    distinct, at = np.unique(hashes, return_index=True)
                    real = distinct != 0
                    values.append(distinct[real])
                    places.append(at[real])
                    counts.append(int(real.sum()))
            ids = np.repeat(np.arange(batch.num_rows), counts[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids)), pa.array(np.concatenate(values).view(np.int64)),
                 pa.array(np.concatenate(places).astype(np.int32))], names=["doc_id", "hash", "run"])

    runs = stored(in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
                  .mapInArrow(hash_runs, "doc_id long, hash long, run int"), "sentence-runs")
    first = runs.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("first_id < last_id").drop("last_id")
    return runs.join(first, "hash").where("doc_id > first_id") \
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("run")).alias("runs"))


def remove_repeated_spans(docs: DataFrame, run: int = RUN, longest: int = LONGEST, fewest: int = FEWEST) -> DataFrame:
    """Remove every sentence that a repeated run of sentences covers, but for the run's first occurrence.

    All runs of ``run`` consecutive sentences (or parts of long ones) are hashed
    and compared over the whole corpus, with A to Z in lower case and white space ignored.  The first
    occurrence is the one with the smallest document id and, within a document,
    the earliest.  Runs of fewer than ``fewest`` words are never removed.

    Returns one row per document: ``doc_id``, the remaining ``text``,
    ``n_sentences`` before removal, ``n_removed`` of them, and ``removed``, the
    removed stretches as (first byte, byte after the last).  A null or empty
    text stays as it is.  A document without an id is only compared with
    itself.
    """

    def cut(batches):
        for batch in text_slices(batches):
            texts, totals, removed, spans = [], [], [], []
            shared = batch.column("runs").to_pylist()
            offsets, data = byte_column(batch.column("text"))
            for block in word_blocks(batch.column("text"), lower=True):
                for row, (own, size, hashes) in enumerate(sentence_runs(block, run, longest, fewest)):
                    bad = np.zeros(len(own) + 1, dtype=np.int64)
                    hit = np.flatnonzero(_repeats(hashes))
                    hit = np.union1d(hit, np.array(shared[block.first_row + row] or [], dtype=np.int64)).astype(int)
                    np.add.at(bad, hit, 1)
                    np.add.at(bad, hit + size, -1)
                    gone = np.cumsum(bad)[:-1] > 0
                    begin, end = block.offsets[row], block.offsets[row + 1]
                    edges = np.append(block.starts[own], end)
                    flips = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                    cuts = [(int(edges[a] - begin), int(edges[b] - begin)) for a, b in zip(flips[::2], flips[1::2])]
                    first = offsets[block.first_row + row]
                    text, parts, at = data[first:first + end - begin].tobytes(), [], 0
                    for a, b in cuts:
                        parts.append(text[at:a])
                        at = b
                    texts.append(b"".join([*parts, text[at:]]))
                    totals.append(len(own))
                    removed.append(int(gone.sum()))
                    spans.append([{"start": a, "end": b} for a, b in cuts])
            text = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(batch.column("text").is_null(), None, text),
                 pa.array(totals, pa.int32()), pa.array(removed, pa.int32()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "text", "n_sentences", "n_removed", "removed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .join(repeated_runs(docs, run, longest, fewest), "doc_id", "left") \
        .mapInArrow(cut, "doc_id long, text string, n_sentences int, n_removed int, "
                         "removed array<struct<start: int, end: int>>")


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without passages that an earlier document has."""
    return remove_repeated_spans(spark.read.parquet(table_location(folder, "documents")))
