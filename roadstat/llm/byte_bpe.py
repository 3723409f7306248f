"""Byte-level BPE encoding by dynamic programming over byte prefixes, and decoding."""

from __future__ import annotations

import base64
import os
import re
import sys
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches
from roadstat.llm.words import text_slices
from roadstat.sources.tables import table_location

RANK_FILE = "byte_bpe_50k.tiktoken"
KEPT_PIECES = 100_000  # encoded pieces that a worker remembers, each under 32 characters
KEPT_PAIRS = 200_000  # token pairs that it remembers as valid or not
CODES_AT_ONCE = 2048  # code points whose kind is looked up together; all surrogates are one such block

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@lru_cache(maxsize=None)
def character_ranges(kind: str) -> list[tuple[int, int]]:
    """First and last code points of the runs of one kind of character, ``L`` (letters) or ``N`` (numbers).

    The tokenizer library knows later versions of Unicode than Python, so its
    own classes decide: an encoding that matches one kind keeps only those.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    kept = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}+", mergeable_ranks=single_bytes, special_tokens={})
    runs: list[tuple[int, int]] = []
    for first in range(0, sys.maxunicode + 1, CODES_AT_ONCE):
        codes = range(first, first + CODES_AT_ONCE)
        if 0xD800 in codes:  # surrogates are no characters
            continue
        for code in map(ord, bytes(kept.encode_ordinary("".join(map(chr, codes)))).decode()):
            if runs and runs[-1][1] == code - 1:
                runs[-1] = runs[-1][0], code
            else:
                runs.append((code, code))
    return runs


@lru_cache(maxsize=None)
def split_pattern(highest: int = sys.maxunicode) -> re.Pattern:
    """The split pattern 's|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?[^ L N]+|space before a word|space.

    ``L`` and ``N`` are all letters and numbers of Unicode.  Contractions may
    stand after the first two alternatives, which cannot begin with ``'``.
    For texts without characters over ``highest``, a smaller pattern is faster.
    """
    letter, number = ("".join(f"\\U{first:08x}-\\U{min(last, highest):08x}" for first, last in character_ranges(kind)
                              if first <= highest) for kind in "LN")
    return re.compile(f" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)| ?[^{WHITE_SPACE}{letter}{number}]+"
                      f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class PrefixEncoder:
    """Encodes bytes by keeping the last token of every prefix's encoding.

    The encoding of a prefix ends in exactly one token that forms a valid pair
    with the last token of what stands before it.  A pair is valid if merging
    its bytes by rank gives the same pair again.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.finder = ahocorasick.Automaton()  # finds all tokens that end at a byte, longest first
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.edges: dict[int, dict[int, list[tuple[bytes, int]]]] = {-1: {}, 0: {}}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes, below: int = sys.maxsize) -> list[bytes]:
        """Join the adjacent parts with the lowest rank until none under ``below`` can be joined."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts at one side of a token while it is merged, each with the rank that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            data, end, found = self.tokens[token], sys.maxsize, []
            while True:
                found.append((data, end))
                if len(data) == 1:
                    break
                end = self.ranks[data]
                data = self.merge(data, end)[side]
            self.edges[side][token] = found
        return found

    def valid_pair(self, left: int, right: int) -> bool:
        """Whether no merge joins bytes of both tokens before the tokens are complete.

        Of two equal merges the left one comes first.
        """
        get = self.ranks.get
        for a, a_ends in self.edge(left, -1):
            for b, b_ends in self.edge(right, 0):
                rank = get(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def known_pair(self, pair: tuple[int, int]) -> bool:
        valid = self.pairs.get(pair)
        if valid is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            valid = self.pairs[pair] = self.valid_pair(*pair)
        return valid

    def extend(self, data: bytes, last: list[int], stop: int | None = None) -> None:
        """Add the last tokens of the prefixes of ``data`` that ``last`` lacks, up to ``stop``."""
        begin = max(0, len(last) - self.longest)
        for at, (token, size) in self.finder.iter(data.decode("latin-1"), begin, len(data) if stop is None else stop):
            if at == len(last) and (size > at or self.known_pair((last[at - size], token))):
                last.append(token)

    def replace(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Put ``new`` in place of ``data[start:end]`` and encode again only near the edit.

        The table is taken over from where as many tokens as the longest one
        has bytes agree again, since later tokens depend on no more.
        """
        edited, table = data[:start] + new + data[end:], last[:start]
        shift, agreed = len(edited) - len(data), 0
        while len(table) < len(edited):
            self.extend(edited, table, len(table) + 1)
            at = len(table) - 1
            agreed = agreed + 1 if at >= start + len(new) and table[at] == last[at - shift] else 0
            if agreed >= self.longest:
                return edited, table + last[len(table) - shift:]
        return edited, table

    def backtrack(self, last: list[int]) -> list[int]:
        """The tokens of the whole input, read from its end."""
        tokens, end = [], len(last)
        while end:
            tokens.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return tokens[::-1]

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        last: list[int] = []
        self.extend(data, last)
        return self.backtrack(last)


class _Pieces(dict):
    """Packed tokens of the pieces met lately, at most twice ``KEPT_PIECES``.

    A full table becomes the older one; pieces that are met again move back.
    """

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = b"".join(t.to_bytes(4, "little") for t in self.encoder.encode(piece.encode()))
        if len(piece) < 32:
            if len(self) >= KEPT_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def worker_pieces(rank_file: bytes) -> _Pieces:
    return _Pieces(PrefixEncoder(read_ranks(rank_file)))


@lru_cache(maxsize=2)
def token_table(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def encode_text(text: str, pieces: _Pieces) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    highest = 0x7F if text.isascii() else 0xFFFF if len(text.encode("utf-16-le")) == 2 * len(text) else sys.maxunicode
    return b"".join(map(pieces.__getitem__, split_pattern(highest).findall(text)))


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, tokens``: every whole text, encoded without special tokens.

    Each match of the split pattern is encoded by itself.  ``tokens`` holds
    the ids as little-endian unsigned 32-bit integers.  A null text counts as
    empty and has no tokens.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def encode(batches):
        pieces = worker_pieces(ranks.value)
        for batch in text_slices(batches):
            tokens = [encode_text(text or "", pieces) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary())],
                                             names=["doc_id", "tokens"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(encode, "doc_id long, tokens binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add the bytes that ``tokens`` stand for, as ``decoded``."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        token_bytes = token_table(ranks.value)
        for batch in text_slices(batches, "tokens"):
            decoded = [b"".join(map(token_bytes.__getitem__, memoryview(tokens or b"").cast("I")))
                       for tokens in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, decoded binary")


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode all documents; return token counts and digests of ids and bytes."""
    return decode_documents(encode_documents(docs, rank_path), rank_path).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ``documents`` table."""
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(spark.read.parquet(table_location(folder, "documents")), rank_path)
