"""Packs tokenised documents into training sequences of a fixed length.

Every task packs the documents that it reads, as they come, so nothing is
shuffled.  It keeps a fixed number of sequences open and puts a piece where it
leaves the least room.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.byte_bpe import RANK_FILE, worker_pieces, encode_text, read_ranks
from roadstat.llm.tables import in_small_batches
from roadstat.llm.words import text_slices
from roadstat.sources.tables import table_location

CAPACITY = 2048  # tokens of a sequence
OPEN = 4096  # sequences that a task keeps open
WINDOW = 1 << 22  # tokens that a task holds, to place the longest pieces first
END = 0  # token that ends every document
# The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{50000}")  # the tokenizer library fails on much longer white space


class OpenSequences:
    """At most ``limit`` sequences with free space, found by a bit for each amount of it."""

    def __init__(self, capacity: int = CAPACITY, limit: int = OPEN):
        self.capacity, self.limit = capacity, limit
        self.bits = 0  # bit f is set if a sequence has f free places
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0
        self.made = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.bits ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece: the fullest sequence that has room, or a new one.

        If too many are open then, the fullest closes.
        """
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


@lru_cache(maxsize=2)
def text_encoder(rank_file: bytes) -> Callable[[str], Iterable[int]]:
    """Turns a text into token ids; strings that look like special tokens are ordinary text."""
    usual = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})

    def encode(text: str) -> Iterable[int]:
        if len(text) >= 50000 and LONG_SPACE.search(text):
            return memoryview(encode_text(text, worker_pieces(rank_file))).cast("I")
        return usual.encode_ordinary(text)

    return encode


def piece_bounds(length: int, capacity: int = CAPACITY) -> list[int]:
    """Where the pieces of a document begin and end; only the first may be shorter than ``capacity``."""
    return [0, *range(length % capacity or capacity, length + 1, capacity)] if length > capacity else [0, length]


def _windows(batches: Iterable[pa.RecordBatch], encode, size: int) -> Iterator[list[tuple]]:
    """Documents as ``id, tokens``, about ``size`` tokens at a time."""
    window, held = [], 0
    for batch in text_slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            tokens = np.array(array("I", encode(text or "")), dtype="<u4")
            window.append((doc_id, np.append(tokens, np.array([END], "<u4"))))
            held += len(tokens) + 1
            if held >= size:
                yield window
                window, held = [], 0
    if window:
        yield window


def pack_documents(docs: DataFrame, rank_path: str, capacity: int = CAPACITY, limit: int = OPEN,
                   window: int = WINDOW) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` tokens.

    A document is its text's tokens, without special ones, and token 0 as its
    end.  Only a document that is longer than a sequence is cut.  Returns one row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``, its place there.  The pieces of a sequence
    leave no gaps; sequence ids are unique but not consecutive.

    A null or empty text is a document of one token.  Repeated rows and ids are
    packed one by one.  Other columns are ignored.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, limit)
        first = TaskContext.get().partitionId() << 33
        for documents in _windows(batches, text_encoder(ranks.value), window):
            pieces = []
            for doc_id, tokens in documents:
                bounds = piece_bounds(len(tokens), capacity)
                pieces += [(doc_id, number, a, b - a, tokens[a:b]) for number, (a, b)
                           in enumerate(zip(bounds, bounds[1:]))]
            pieces.sort(key=lambda piece: -piece[3])
            placed = [sequences.place(piece[3]) for piece in pieces]
            for begin in range(0, len(pieces), 1000):
                some, places = pieces[begin:begin + 1000], placed[begin:begin + 1000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([p[0] for p in some], pa.int64()), pa.array([p[1] for p in some], pa.int32()),
                    pa.array([p[2] for p in some], pa.int64()), pa.array([p[3] for p in some], pa.int64()),
                    pa.array([p[4].tobytes() for p in some], pa.binary()),
                    pa.array([first + sequence for sequence, _ in places], pa.int64()),
                    pa.array([offset for _, offset in places], pa.int64()),
                ], names=["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")


def sequence_packing_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of the ``documents`` table stand, with a checksum of their tokens."""
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(spark.read.parquet(table_location(folder, "documents")), rank_path).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
