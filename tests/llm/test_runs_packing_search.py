"""Periodic runs, packed sequences and ranked search against plain versions of each."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadstat.llm.periodic_runs import periodic_runs, run_summary, runs_in_block
from roadstat.llm.ranked_search import ranked_search
from roadstat.llm.sequence_packing import OpenSequences, pack_documents
from roadstat.llm.words import word_blocks

ODD_TEXTS = [None, "", " \t\n", "one", "Été 12-34 'tis", " x y", "<|endoftext|> end"]


def plain_runs(words, repeats, least):
    runs = []
    for period in range(1, len(words) // repeats + 1):
        for begin in range(len(words) - period):
            if begin and words[begin - 1] == words[begin - 1 + period]:
                continue
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - begin
            shorter = any(words[begin:begin + length - p] == words[begin + p:begin + length] for p in range(1, period))
            if end > begin and length >= max(least, repeats * period) and not shorter:
                runs.append((begin, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_for_every_period():
    draw = random.Random(7)
    for repeats, least in [(4, 6), (2, 2), (3, 4)] * 60:
        letters = "abcde"[:draw.randint(1, 5)]
        texts = [[draw.choice(letters) for _ in range(draw.randint(0, 9))] * draw.randint(1, 7)
                 + [draw.choice(letters) for _ in range(draw.randint(0, 25))] for _ in range(4)]
        for block in word_blocks(pa.array([" ".join(text) for text in texts])):
            found = runs_in_block(block, repeats, least)
            for row, text in enumerate(texts):
                assert [tuple(run) for run in found.get(row, [])] == plain_runs(text, repeats, least)


def test_runs_of_odd_rows(spark):
    long = "a b " * 30000 + "c"
    texts = [*ODD_TEXTS, "x y x y x y x y z", "x y x y x y x y z", long]
    docs = spark.createDataFrame([(i // 2, text, "kept out") for i, text in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    found = periodic_runs(docs)
    rows = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    assert rows == sorted([(i // 2, [], " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
                           for i, text in enumerate(ODD_TEXTS)]
                          + [(3, [(0, 8, 2)], "x y z"), (4, [(0, 8, 2)], "x y z"), (4, [(0, 60000, 2)], "a b c")])
    assert {r.exponent_milli for r in run_summary(found).collect()} == {None, 4000, 30_000_000}
    assert periodic_runs(docs.limit(0)).count() == 0


def test_open_sequences_take_the_fullest_that_fits():
    draw, sequences, plain = random.Random(3), OpenSequences(capacity=50, limit=5), {}
    for made in range(2000):
        length = draw.randint(1, 50)
        fitting = [space for space in plain.values() if space >= length]
        sequence, offset = sequences.place(length)
        if fitting:
            assert 50 - offset == min(fitting) == plain.pop(sequence)
        else:
            assert offset == 0 and sequence not in plain
        if 50 - offset > length:
            if len(plain) == 5:
                fullest = min(plain.values())
                closed = set(plain) - {s for spaces in sequences.by_space for s in spaces}
                assert len(closed) == 1 and plain.pop(closed.pop()) == fullest
            plain[sequence] = 50 - offset - length


def test_packed_documents_hold_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*ODD_TEXTS, "word " * 100, "word " * 63, "word " * 64, "a b " * 5000, "x" + " " * 60000 + "y", "one", "one"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, piece int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    for doc_id, text in enumerate(texts):
        rows = sorted(pieces[doc_id], key=lambda row: row.piece)
        tokens = np.frombuffer(b"".join(row.tokens for row in rows), "<u4").tolist()
        assert tokens == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [row.start for row in rows] == [0, *np.cumsum([row.length for row in rows])[:-1]]
        assert len(rows) == 1 or {row.length for row in rows[1:]} == {64}


def plain_search(docs, items, top):
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    counts = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = set()
    for item_id, text in items:
        best = Counter()
        for doc_id, count in counts:
            norm = 25 + 75 * sum(count.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * count[term] // (1000 * count[term] + 8 * norm))
                        for term, times in terms(text).items() if term in count)
            if score > 0 and doc_id is not None:
                best[doc_id] = max(best[doc_id], score)
        ranked = sorted((-score, doc_id) for doc_id, score in best.items())[:top]
        found |= {(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(ranked)}
    return found


def test_search_equals_scoring_every_document(spark):
    draw = random.Random(5)
    vocabulary = [f"w{int(draw.paretovariate(0.5))}" for _ in range(400)]
    docs = [(i, " ".join(draw.choices(vocabulary, k=int(draw.paretovariate(0.6)) % 3000))) for i in range(300)]
    docs += [(i, text) for i, text in enumerate(ODD_TEXTS, 300)] + [(7, docs[7][1]), (None, docs[8][1]), (400, docs[9][1])]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for i in range(12)]
    items += [(20, None), (21, "!"), (22, "absent"), (23, "ÉTÉ Été 12"), items[3]]
    frames = (spark.createDataFrame([(*row, "extra") for row in rows], f"{key} long, text string, score string")
              .repartition(3) for key, rows in (("doc_id", docs), ("item_id", items)))
    found = {tuple(row) for row in ranked_search(*frames, top=5, block=9).collect()}
    assert found == plain_search(docs, items, 5)


def test_search_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some words")], f"{key} long, text string") for key in ("doc_id", "item_id"))
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
