"""Runs of words that repeat with a period, such as a sentence generated over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends.  Under one of two opposite orders of
the words, the longest Lyndon word at some place of a run is exactly one period
long.  So the Lyndon words of every place, extended to both sides as far as the
period holds, give all runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches
from roadstat.llm.words import WordBlock, mix, text_slices, word_blocks

REPEATS = 4  # periods that a run has at least
WORDS = 6  # words that it has at least
CUT_ROUNDS = 8  # passes that look for places which no run can cross
RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place.

    ``letters`` are positive numbers; 0 marks a border, which no word crosses,
    and has length 0.  The first entry must be a border.

    Suffixes are grouped by their longest Lyndon prefix.  Groups start as
    single letters and are taken from the highest to the lowest.  A taken group
    is final.  Its prefix also prolongs those of the nearest lower suffixes
    before its members, as often as these follow one another; the prolonged
    suffixes form new groups just above their old ones.
    """
    group = np.unique(letters, return_inverse=True)[1]
    by_group = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
    members = [places.tolist() for places in by_group]
    size = [1] * len(members)
    lower = list(range(-1, len(members) - 1))
    higher = list(range(1, len(members) + 1))
    higher[-1] = -1
    group = group.tolist()
    before, after = list(range(-1, len(group))), list(range(1, len(group) + 1))  # places not taken yet
    lengths = [0] * len(group)
    taken = len(members) - 1
    while taken > 0:
        length = size[taken]
        previous, times, moves = -1, 0, {}
        for place in members[taken]:
            if group[place] != taken:
                continue
            lengths[place] = length
            left, right = before[place], after[place]
            after[left], before[right] = right, left
            if left == previous:
                times += 1
                continue
            if times and group[previous]:
                moves.setdefault((times, group[previous]), []).append(previous)
            previous, times = left, 1
        if times and group[previous]:
            moves.setdefault((times, group[previous]), []).append(previous)
        for times, old in sorted(moves, reverse=True):
            new, above = len(members), higher[old]
            members.append(moves[times, old])
            size.append(size[old] + times * length)
            lower.append(old)
            higher.append(above)
            lower[above], higher[old] = new, new
            for place in members[new]:
                group[place] = new
        taken = lower[taken]
    return np.array(lengths)


class CommonExtensions:
    """How far the words after, or before, two places agree.

    Keeps a number for every stretch of 1, 2, 4 and so on words; equal
    stretches have equal numbers, so nothing depends on hashes.  No stretch
    crosses a border.
    """

    def __init__(self, letters: np.ndarray, longest: int):
        border = letters == 0
        names = np.where(border, letters.max() + np.cumsum(border), letters)
        self.levels = [names]
        while 2 << len(self.levels) <= 2 * longest:
            half = 1 << (len(self.levels) - 1)
            second = np.concatenate([names[half:], np.zeros(min(half, len(names)), names.dtype)])[:len(names)]
            names = np.unique(names * (names.max() + 1 + len(names)) + second, return_inverse=True)[1]
            self.levels.append(names.astype(np.int32))
            names = names.astype(np.int64)

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        agreed = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, last = self.levels[level], len(self.levels[level]) - 1
            same = names[np.minimum(a + agreed, last)] == names[np.minimum(b + agreed, last)]
            agreed += same.astype(np.int64) << level
        return agreed

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Agreement of the words before ``a`` and ``b``, for ``a < b``."""
        agreed = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names = self.levels[level]
            left = a - agreed - (1 << level)
            same = (left >= 0) & (names[np.maximum(left, 0)] == names[np.maximum(b - agreed - (1 << level), 0)])
            agreed += same.astype(np.int64) << level
        return agreed


def runs_of(letters: np.ndarray, longest: int, repeats: int = REPEATS, words: int = WORDS) -> np.ndarray:
    """All runs as rows ``start, length, period``, by start, then period.

    ``letters`` are as in :func:`lyndon_lengths` and end with a border;
    ``longest`` bounds the distance of borders.
    """
    extensions = CommonExtensions(letters, longest)
    found = []
    for order in (letters, np.where(letters > 0, letters.max() + 1 - letters, 0)):
        period = lyndon_lengths(order)
        root = np.flatnonzero(period > 0)
        root = root[letters[root] == letters[root + period[root]]]
        period = period[root]
        start = root - extensions.backward(root, root + period)
        length = root + period + extensions.forward(root, root + period) - start
        kept = length >= np.maximum(words, repeats * period)
        found.append(np.stack([start, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repetitive_stretches(block: WordBlock, repeats: int = REPEATS,
                         words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places and hashes of all words that may belong to a run, and the number of their stretch.

    Every word of a run occurs in it at least ``repeats`` times.  A word that
    is rarer in its stretch therefore cuts it in two, and what remains is
    looked at again.
    """
    hashes = block.hashes()
    places = np.arange(len(hashes))
    stretch = np.repeat(np.arange(block.rows), np.diff(block.bounds))
    for _ in range(CUT_ROUNDS):
        key = mix(hashes[places] + mix(stretch.astype(np.uint64) + np.uint64(1)))
        _, word, count = np.unique(key, return_inverse=True, return_counts=True)
        frequent = count[word] >= repeats
        all_frequent = frequent.all()
        places, stretch = places[frequent], stretch[frequent]
        begins = np.ones(len(places), dtype=bool)
        begins[1:] = (np.diff(places) != 1) | (np.diff(stretch) != 0)
        stretch = np.cumsum(begins) - 1
        long = np.bincount(stretch, minlength=1)[stretch] >= words
        places, stretch = places[long], stretch[long]
        if all_frequent or not len(places):
            break
    return places, hashes[places], stretch


def runs_in_block(block: WordBlock, repeats: int = REPEATS, words: int = WORDS) -> dict[int, np.ndarray]:
    """The runs of each row of a block that has any; starts count the row's own words."""
    places, hashes, stretch = repetitive_stretches(block, repeats, words)
    if not len(places):
        return {}
    begins = np.flatnonzero(np.diff(stretch, prepend=-1))
    letters = np.insert(np.unique(hashes, return_inverse=True)[1] + 1, begins, 0)
    place = np.insert(places, begins, 0)
    runs = runs_of(np.append(letters, 0), int(np.diff(begins, append=len(places)).max()) + 1, repeats, words)
    runs[:, 0] = place[runs[:, 0]]
    row = np.searchsorted(block.bounds, runs[:, 0], side="right") - 1
    runs[:, 0] -= block.bounds[row]
    edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
    return {int(row[a]): runs[a:b] for a, b in zip(edges, edges[1:])}


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """Of each run, keep the first period only."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, words: int = WORDS) -> DataFrame:
    """Find the periodic runs of every document, and its text without the repeats.

    A word is whatever stands between ASCII white space.  A run has at least
    ``repeats`` periods and ``words`` words.  Returns one row per document:
    ``doc_id``, ``runs`` (structs of first word, number of words and period, by
    first word, then period) and ``collapsed`` (the words that remain if each
    run keeps its first period only, joined by one blank).  A null or empty
    text has no runs and an empty ``collapsed``; repeated rows and ids are
    treated one by one.  Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            runs = {block.first_row + row: found for block in word_blocks(texts)
                    for row, found in runs_in_block(block, repeats, words).items()}
            collapsed = []
            for row, text in enumerate(texts.to_pylist()):
                kept = (text or b"").split()
                collapsed.append(b" ".join(without_repeats(kept, runs[row]) if row in runs else kept))
            sizes = [len(runs.get(row, ())) for row in range(batch.num_rows)]
            table = np.concatenate([*(runs[row] for row in sorted(runs)), np.empty((0, 3), np.int64)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(table[:, i].astype(np.int64)) for i in range(3)],
                                               names=["start", "length", "period"])),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ], names=["doc_id", "runs", "collapsed"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def strongest(runs: str) -> Column:
    """The run with the most periods, the first of equals; null if there is none."""
    return F.expr(f"reduce({runs}, get({runs}, 0), (best, run) -> "
                  f"if(run.length * best.period > best.length * run.period, run, best))")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs`, the number of runs, the strongest one and digests of the rest."""
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("best", strongest("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
