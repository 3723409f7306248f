"""Near-duplicates, repeated spans, site lines and licence notices against plain versions."""

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadstat.llm.components import connected_components
from roadstat.llm.license_notices import NOTICES, WHOLE, align, best_stretch, find_notices, license_texts, notice_words
from roadstat.llm.near_duplicates import linked_within, near_duplicates
from roadstat.llm.repeated_spans import remove_repeated_spans
from roadstat.llm.site_lines import remove_spread_lines
from roadstat.llm.words import shingle_hashes, word_blocks

DOCS = "doc_id long, text string, source string, line string, set_id int"  # the last two clash with inner names


def _prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) + rng.choice(["", "", "", "."]) for _ in range(words))


def _plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_word_blocks_split_like_the_pattern():
    texts = ["", None, " a\x0bB\u00a0c\x1cd ", "É È\n\n", "x" * 50, "  ", "one two\tthree"]
    found = []
    for block in word_blocks(pa.array(texts), lower=True, block_bytes=10):
        for a, b in zip(block.bounds, block.bounds[1:]):
            found.append([block.data[s:e].tobytes().decode() for s, e in zip(block.starts[a:b], block.ends[a:b])])
    assert found == [_plain_words(t) for t in texts]


def test_equal_words_hash_alike_at_any_place():
    block = next(word_blocks(pa.array(["ab cd ab", "cd"])))
    a, b, c, d = block.hashes()
    assert a == c and b == d and a != b
    assert len(shingle_hashes(np.array([a, b, c]), 5)) == 1


def test_components_of_a_chain_a_star_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    links += [(203, 202), (202, 201), (201, 203)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100),
                     **dict.fromkeys((201, 202, 203), 201)}


def _plain_components(texts):
    sets = {}
    for doc_id, text in texts.items():
        w = _plain_words(text)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    lowest = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in texts}


@pytest.mark.parametrize("block", [512, 7])
def test_near_duplicates_match_all_pairs(spark, block):
    rng = random.Random(5)
    texts = {0: "", 1: None, 2: " \n ", 3: "two words", 4: "TWO  words", 5: "two others"}
    for group in range(12):
        base = _prose(rng, rng.choice([20, 90, 400])).split(" ")
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, len(copy) // 30)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts[len(texts)] = " ".join(copy)
    rows = [(i, t, "s", "x", 1) for i, t in texts.items()]
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _plain_components(texts)


def test_an_unlucky_sketch_does_not_hide_a_similar_pair():
    low, common = np.arange(64, dtype=np.uint64), np.arange(100, 1100, dtype=np.uint64)
    pair = [np.concatenate([low[:42], low[42 + i::2], common]) for i in range(2)]  # 42 of the 64 smallest are shared
    assert linked_within(pair, np.array([True, False]), np.array([False, True])) == [(0, 1)]


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f", "s", None, None), (4, "a b c d e f", None, None, None), (4, "a b c d e f", None, None, None)]
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(0, None, True), (4, 4, True), (4, 4, True)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(2)
    passage = "The quick report was late again this year. Nobody in the office had read it. It was then filed away for good. "
    own = {i: " ".join(f"{_prose(rng, 8).replace('.', '')}." for _ in range(4)) for i in range(4)}
    rows = [(1, own[0] + "\n" + passage + own[1]), (2, own[2] + " " + passage), (3, own[3]), (5, passage + "Éh. " + passage),
            (6, None), (7, ""), (8, "Yes. No. Yes. No. Yes. No."), (9, "Yes. No. Yes. No. Yes. No."), (None, own[3])]
    found = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert {i for i, r in found.items() if r.text != texts[i]} == {2, 5}
    assert found[2].text == own[2] + " " and found[2].n_removed == 3
    assert found[5].text == "Éh. "
    span = found[2].removed[0]
    assert texts[2].encode()[span.start:span.end].decode() == passage


def test_one_repeated_passage_in_one_document(spark):
    passage = "The quick report was late again this year. Nobody in the office had read it. It was then filed away for good. "
    found = remove_repeated_spans(spark.createDataFrame([(1, passage + passage)], "doc_id long, text string")).first()
    assert found.text == passage


def test_repeated_passages_without_sentence_ends_go_at_any_offset(spark):
    rng = random.Random(8)
    own = [_prose(rng, n).replace(".", "") for n in (4, 9, 60, 30, 30)]
    rows = [(1, f"{own[0]} {own[2]} {own[3]}"), (2, f"{own[1]} {own[2]} {own[4]}")]
    found = {r.doc_id: r.text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = found[2].split()
    assert found[1] == rows[0][1]
    assert left[:9] == own[1].split() and left[-30:] == own[4].split()
    assert len(left) < 9 + 30 + 30  # most of the passage is gone


def test_lines_on_many_sites_go_but_for_the_first(spark):
    rng = random.Random(3)
    lines = {f"common line number {n}": n for n in range(1, 31)}
    rows = [(100 * n + s, f"own text {rng.random()} here\n{line} \nshort", f"site{s}", "x", 1)
            for line, n in lines.items() for s in range(n)]
    rows += [(9000, None, "site1", "x", 1), (9001, "", "site1", "x", 1), (None, "common line number 30", "site2", "x", 1),
             (9002, "common line number 9", "site1", "x", 1), (9003, "common line number 9", None, "x", 1)]
    found = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for doc_id, text, *_ in rows:
        if doc_id is None or doc_id >= 9000:
            assert found[doc_id].text == text and found[doc_id].n_removed == 0
        else:
            spread = doc_id // 100 >= 10 and doc_id % 100 > 0
            assert found[doc_id].n_removed == spread + (doc_id > 100)  # "short" stands on 30 sites
            assert ("common" in found[doc_id].text) != spread
            assert ("short" in found[doc_id].text) == (doc_id == 100)


def test_short_and_indented_lines_on_many_sites_go(spark):
    ends = ["", "\t", " \t", "\r", "\u00a0", "\u3000"]
    rows = [(i, f"own{i}\n{ends[i % 6]}Privacy policy{ends[i % 5]}\n\n{ends[i % 4]}\u9996\u9875\nhalf{i // 9}", f"site{i}", "x", 1)
            for i in range(18)]
    found = {r.doc_id: r.text for r in remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: text if i == 0 else f"own{i}\n\nhalf{i // 9}" for i, text, *_ in rows}


def test_notices_are_found_with_small_changes(spark):
    rng = random.Random(4)
    long = NOTICES["MIT"][1].replace("charge", "cost")
    rows = [(1, _prose(rng, 300) + "\n" + NOTICES["Apache-2.0"][0] + "\n" + _prose(rng, 300)), (2, long), (3, None), (4, ""),
            (5, "All reports are in. The rights of the rest are reserved."), (6, "licensed under cc by-nc 4.0"),
            (7, "the " * 5000 + "All rights reserved.")]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (6, "CC-BY-NC-4.0"), (7, "all-rights-reserved")}


def test_whole_texts_are_found_without_their_opening(spark):
    texts = license_texts()
    names = sorted(texts)
    rows = [(i, "Some words before. " + texts[n][len(texts[n]) // 20:] + " Some words after.") for i, n in enumerate(names)]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).where(f"notice = '{WHOLE}'").collect()
    assert sorted((names[r.doc_id], r.license) for r in found) == [(n, n) for n in names]


def test_words_that_tell_licences_apart_must_agree(spark):
    start = "This work is licensed under "
    texts = {"GPL-2.0": "the GNU General Public License, version 2.", "LGPL-3.0": "the GNU Lesser General Public License, version 3.",
             "CC-BY-NC-4.0": "a Creative Commons Attribution-NonCommercial 4.0 International License.",
             "CC-BY-4.0": "a Creative Commons Attribution 4.0 International License.",
             None: "a Creative Commons Attribution 3.0 International License."}
    rows = [(i, start + text) for i, text in enumerate(texts.values())]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))[:4]


def test_alignment_rises_in_both_texts():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice("abcdefghij") for _ in range(rng.randint(0, 12))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[x] == b[y] for x, y in pairs)
        assert all(x < u and y < v for (x, y), (u, v) in zip(pairs, pairs[1:]))
    words = notice_words(NOTICES["GPL-3.0"][1])
    assert len(align(words, words)) == len(words)


def test_short_statements_name_their_licence(spark):
    texts = {"MIT": "This project is licensed under the MIT License.", "BSD-3-Clause": "Released under the BSD 3-Clause License.",
             "GPL-3.0": "Licensed under the GNU General Public License v3.0.", "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
             "": "The GNU project and MIT are under the same roof as the general public."}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_notices(docs).collect()}
    assert found == {(i, name) for i, name in enumerate(texts) if name}
    assert find_notices(docs.limit(0)).count() == 0


def test_best_stretch_equals_a_search_of_all_stretches():
    rng = random.Random(4)
    for _ in range(300):
        places = sorted(rng.sample(range(60), rng.randint(0, 25)))
        pairs = list(enumerate(places))
        dense = [(j - i + 1) for i in range(len(pairs)) for j in range(i, len(pairs))
                 if j - i + 1 >= 0.6 * (places[j] - places[i] + 1) - 1e-9]
        count, first, last = best_stretch(pairs)
        assert count == max(dense, default=0)
        assert not pairs or places.index(last) - places.index(first) + 1 == count


def test_words_are_split_in_little_memory():
    texts = pa.array([_prose(random.Random(row), 1000) for row in range(400)])  # 2 MB
    for block in word_blocks(texts):  # fills tables that stay
        block.hashes()
    tracemalloc.start()
    words = sum(len(block.hashes()) for block in word_blocks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 400_000 and peak < 20 << 20
