"""Benchmark items that leaked into documents, found by searching a BM25 index of the items."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import shingle_hashes, text_slices, word_blocks
from roadstat.sources.tables import table_location

THRESHOLD = 0.6  # part of an item's own BM25 score that a passage must reach
OVERLAP = 0.6  # part of the question's word triples, and of the answer's words, that it must hold
SHARD = 512  # items in one index
TOGETHER = 8  # indexes that are sent to all tasks and searched in one pass over the documents
BLOCK = 8  # items that share their highest scores in the index
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual k1 and b of BM25


def _words(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for block in word_blocks(pa.array(texts, pa.string()), lower=True):
        words = block.hashes()
        found += [words[a:b] for a, b in zip(block.bounds, block.bounds[1:])]
    return found


@dataclass
class ItemStatistics:
    """Word statistics over all items, of which an index may hold only a part."""

    items: int
    words: int
    longest: int
    terms: np.ndarray  # sorted word hashes, at least those of the index
    frequency: np.ndarray  # items that hold each of them


class ItemIndex:
    """Inverted lists of the items' words with BM25 scores, and the highest score of each block of items.

    Scores are parts of the score that an item's own text would get, so one
    threshold serves short and long items.  ``statistics`` default to those of
    the index's own items.
    """

    def __init__(self, ids: list, questions: list[str | None], answers: list[str | None],
                 statistics: ItemStatistics | None = None):
        self.ids = ids
        question, answer = _words(questions), _words(answers)
        self.questions = [(min(3, len(q)), np.unique(shingle_hashes(q, 3))) for q in question]
        self.answers = [np.unique(a) for a in answer]
        items = [np.concatenate(x) for x in zip(question, answer)]
        lengths = np.array([len(x) for x in items])
        distinct = [np.unique(x, return_counts=True) for x in items]
        self.terms, frequency = np.unique(np.concatenate([x for x, _ in distinct]), return_counts=True)
        known = statistics or ItemStatistics(len(items), int(lengths.sum()), int(lengths.max()), self.terms, frequency)
        self.longest = known.longest
        frequency = known.frequency[np.searchsorted(known.terms, self.terms)]
        rarity = np.log(1 + (known.items - frequency + 0.5) / (frequency + 0.5))
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.terms]
        self.block_highest = np.zeros((len(self.terms), math.ceil(len(items) / BLOCK)), dtype=np.float32)
        for item, (words, counts) in enumerate(distinct):
            at = np.searchsorted(self.terms, words)
            norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[item] * known.items / known.words)
            scores = rarity[at] * counts * (SATURATION + 1) / (counts + norm)
            scores /= scores.sum()
            for term, score in zip(at.tolist(), scores.tolist()):
                self.postings[term][0].append(item)
                self.postings[term][1].append(score)
            column = self.block_highest[:, item // BLOCK]
            column[at] = np.maximum(column[at], scores)
        self.highest = self.block_highest.max(axis=1)

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that the distinct ``terms`` give at least ``threshold``, by block-max WAND.

        The lists advance together.  The pivot is the first item that the
        lists' highest scores could lift to the threshold; if the highest
        scores within its block cannot, the whole block is skipped.
        """
        lists = [[self.postings[t][0], self.postings[t][1], 0, float(self.highest[t]), t] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0][x[2]])
            bound, pivot = 0.0, None
            for place, entry in enumerate(lists):
                bound += entry[3]
                if bound >= threshold:
                    pivot = entry[0][entry[2]]
                    break
            if pivot is None:
                break
            while place + 1 < len(lists) and lists[place + 1][0][lists[place + 1][2]] == pivot:
                place += 1
            ahead = lists[:place + 1]
            if sum(float(self.block_highest[x[4], pivot // BLOCK]) for x in ahead) < threshold:
                target = (pivot // BLOCK + 1) * BLOCK
                if place + 1 < len(lists):
                    target = min(target, lists[place + 1][0][lists[place + 1][2]])
            elif lists[0][0][lists[0][2]] == pivot:
                score = sum(x[1][x[2]] for x in ahead)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for entry in ahead:
                entry[2] = bisect_left(entry[0], target, entry[2])
            lists = [x for x in lists if x[2] < len(x[0])]
        return found

    def passages(self, words: np.ndarray, bounds: np.ndarray, threshold: float):
        """Passages that may hold an item, as (row, first word, word after the last, terms).

        Passages are twice as long as the longest item and overlap by half, so
        every item lies in one of them.  Those in which no block of items can
        reach the threshold are left out.
        """
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        row = np.searchsorted(bounds, known, side="right") - 1
        step, first = max(1, self.longest), np.concatenate([[0], np.cumsum(np.diff(bounds) // max(1, self.longest) + 2)])
        passage = first[row] + (known - bounds[row]) // step + 1  # the later of a word's two passages
        keys = np.unique(np.concatenate([passage, passage - 1]) * len(self.terms) + np.tile(at[known], 2))
        for _ in range(2):  # a rough bound first, then one for each block
            passage, term = np.divmod(keys, len(self.terms))
            starts = np.flatnonzero(np.diff(passage, prepend=-1))
            if not len(starts):
                return
            rough = np.add.reduceat(self.highest[term], starts)
            keep = rough >= threshold - 1e-4
            if keep.all():
                keep = np.add.reduceat(self.block_highest[term], starts).max(axis=1) >= threshold - 1e-4
            keys = keys[np.repeat(keep, np.diff(starts, append=len(keys)))]
        passage, term = np.divmod(keys, len(self.terms))
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        for number, terms in zip(passage[starts], np.split(term, starts[1:]) if len(starts) else []):
            row = int(np.searchsorted(first, number, side="right")) - 1
            begin = int(bounds[row]) + (int(number - first[row]) - 1) * step
            yield row, max(begin, int(bounds[row])), min(begin + 2 * step, int(bounds[row + 1])), terms.tolist()

    def verify(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Parts of the item's question and answer that stand in a passage; an empty part counts as there."""
        (width, runs), answer = self.questions[item], self.answers[item]
        return (float(np.isin(runs, shingle_hashes(words, width)).mean()) if width else 1.0,
                float(np.isin(answer, words).mean()) if len(answer) else 1.0)


def _item_words(texts: DataFrame) -> DataFrame:
    """``part, term, n, length``: how often each word stands in an item, and the item's length."""

    def count(batches):
        for batch in batches:
            both = zip(*(_words(batch.column(c).to_pylist()) for c in ("question", "answer")))
            for part, words in zip(batch.column("part").to_pylist(), map(np.concatenate, both)):
                terms, counts = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(terms), part), pa.int64()), pa.array(terms.view(np.int64)),
                    pa.array(counts, pa.int64()), pa.array(np.full(len(terms), len(words)), pa.int64())],
                    names=["part", "term", "n", "length"])

    return texts.select("part", "question", "answer").mapInArrow(count, "part long, term long, n long, length long")


def _search(docs: DataFrame, indexes: list[ItemIndex], threshold: float, overlap: float) -> DataFrame:
    """Search every index for every document, in one pass over the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(indexes)

    def search(batches):
        for batch in text_slices(batches):
            ids, found = batch.column("doc_id").to_pylist(), {}
            for block in word_blocks(batch.column("text"), lower=True):
                words = block.hashes()
                for items in shared.value:
                    for row, first, last, terms in items.passages(words, block.bounds, threshold):
                        for item, score in items.search(terms, threshold):
                            question, answer = items.verify(item, words[first:last])
                            if question >= overlap and answer >= overlap:
                                key = block.first_row + row, items.ids[item]
                                found[key] = max(found.get(key, (0, 0, 0)), (score, question, answer))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[row] for row, _ in found], pa.int64()),
                pa.array([item for _, item in found], pa.string()),
                *(pa.array([v[i] for v in found.values()], pa.float64()) for i in range(3))],
                names=["doc_id", "item", "score", "question_overlap", "answer_overlap"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, item string, score double, question_overlap double, answer_overlap double")


def question_and_answer(items: DataFrame) -> DataFrame:
    """Split ``item_id, text`` before its last sentence, which is taken as the answer."""
    pattern = r"(?s)^(.*[.!?])\s+(\S.*)$"
    found = F.col("text").rlike(pattern)
    return items.select("item_id", F.when(found, F.regexp_extract("text", pattern, 1)).otherwise(F.col("text"))
                        .alias("question"), F.when(found, F.regexp_extract("text", pattern, 2)).alias("answer"))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
               shard: int = SHARD) -> DataFrame:
    """Find the benchmark items ``item_id, question, answer`` that stand in documents.

    Every passage of every document is a query to a BM25 index of the items;
    all items over the threshold are retrieved, and kept if the passage holds
    enough of both question and answer.  Equal items are searched once.  About
    ``shard`` of them form an index, so that the size of what tasks receive is
    bounded; all indexes use the word statistics of all items, so their number
    does not change the result.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``, one
    row for each leaked item of a document, repeated items included.  Null and
    empty texts and items match nothing.  Rows without a ``doc_id`` are
    searched too.
    """
    spark = docs.sparkSession
    items = items.where(r"concat_ws(' ', question, answer) rlike '[^\\x20\\x09-\\x0D]'").select(
        F.col("item_id").cast("long"), "question", "answer", F.sha1(F.to_json(F.struct("question", "answer"))).alias("item"))
    ids = stored(items, "benchmark-items")
    texts = ids.select("item", "question", "answer").dropDuplicates(["item"])
    total = texts.count()
    if not total:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, "
                                         "answer_overlap double")
    shards = math.ceil(total / shard)
    texts = stored(texts.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(shards))), "benchmark-texts")
    words = stored(_item_words(texts), "benchmark-words")
    size = words.agg(F.sum("n").alias("words"), F.max("length").alias("longest")).first()
    frequency = words.groupBy("term").agg(F.count("*").alias("items"))

    found = []
    for first in range(0, shards, TOGETHER):
        here = F.col("part").between(first, first + TOGETHER - 1)
        known = words.where(here).select("term").distinct().join(frequency, "term").toPandas()
        terms = known["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        statistics = ItemStatistics(total, size["words"], size["longest"], terms[order], known["items"].to_numpy()[order])
        rows = texts.where(here).toPandas().sort_values("item")  # about SHARD * TOGETHER items
        found.append(_search(docs, [ItemIndex(*(part[c].tolist() for c in ("item", "question", "answer")), statistics)
                                    for _, part in rows.groupby("part")], threshold, overlap))
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks.join(ids.select("item", "item_id"), "item") \
        .select("doc_id", "item_id", "score", "question_overlap", "answer_overlap")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table that leaked into the ``documents`` table."""
    return find_leaks(spark.read.parquet(table_location(folder, "documents")),
                      question_and_answer(spark.read.parquet(table_location(folder, "benchmark"))))
