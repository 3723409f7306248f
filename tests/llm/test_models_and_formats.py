"""Quality, leaks, URL rules, BPE, archives and the pipeline against plain versions."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from math import comb

import numpy as np
import pytest

import corpus_pipeline
from roadstat.llm import quality_classifier
from roadstat.llm.benchmark_leaks import ItemIndex, find_leaks
from roadstat.llm.byte_bpe import (
    RANK_FILE, PrefixEncoder, character_ranges, decode_documents, encode_documents, read_ranks,
)
from roadstat.llm.quality_rules import CUTOFFS, RULES, binomial_tail, controlled_cutoffs, judge_quality, text_measures
from roadstat.llm.url_rules import address_parts, declared_targets, judge_urls
from roadstat.llm.web_archive import archive_round_trip, read_archives, with_originals, write_archives
from roadstat.session import table_path

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def rank_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def test_classifier_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = quality_classifier.quality_classifier_job(spark, f"{data_dir}/sf0.01")
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_classifier_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None, 2.5), (None, "", None)], "doc_id long, text string, score double")
    model = quality_classifier.fit(docs, spark.createDataFrame([(7, 1), (1, None)], "doc_id long, quality int"))
    assert [(r.score, r.predicted) for r in quality_classifier.score_quality(docs, model).collect()] == [(0.5, 0)] * 2
    assert quality_classifier.score_quality(docs.limit(0), model).count() == 0


def test_search_finds_all_items_over_the_threshold():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 9))) for _ in range(70)]
    index = ItemIndex(list(range(70)), texts, [None] * 70)
    for _ in range(200):
        terms = sorted(rng.sample(range(len(index.terms)), rng.randint(1, 12)))
        scores = Counter()
        for term in terms:
            for item, score in zip(*index.postings[term]):
                scores[item] += score
        found = dict(index.search(terms, 0.5))
        assert set(found) == {i for i, s in scores.items() if s >= 0.5}
        assert all(abs(found[i] - scores[i]) < 1e-9 for i in found)


@pytest.mark.parametrize("shard", [512, 3])
def test_leaks_anywhere_in_a_text(spark, shard):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 40))) + ".", " ".join(word() for _ in range(5))) for i in range(8)]
    items += [(i, *items[2][1:]) for i in range(20, 32)] + [(90, None, None), (91, "", " ")]
    docs, want = [(900, None), (901, ""), (902, items[0][1].split(" ")[0])], set()
    for i in range(40):
        words = [word() for _ in range(rng.randint(0, 300))]
        if i % 2:
            item = rng.choice(items[:8])
            words.insert(rng.randint(0, len(words)), f"{item[1]} {item[2]}".upper())
            want |= {(i, other[0]) for other in items if other[1:] == item[1:]}
        docs.append((i, " ".join(words)))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, question string, answer string"), shard=shard)
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame([], "item_id long, question string, answer string")).count() == 0


def test_measures_match_a_plain_count(spark):
    texts = {1: "a b c x a b c", 2: "a a a a", 3: None, 4: "", 5: "É#é <b>\n x\n\n x\nx", 6: "a b\na b\na b c\n"}
    want = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        want[doc_id] = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
                        len(lines) - len(set(lines)), len(repeated))
    found = text_measures(spark.createDataFrame([(i, "en", t) for i, t in texts.items()], "doc_id long, stratum string, text string"))
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()} == want


def test_word_statistics_do_not_depend_on_the_size_of_an_index(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(3, 20))), None) for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefghij", k=90))) for i in range(30)], "doc_id long, text string")
    found = [{tuple(r) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, question string, answer string"),
                                           threshold=0.3, overlap=0.2, shard=shard)
              .selectExpr("doc_id", "item_id", "round(score, 6)", "question_overlap").collect()} for shard in (512, 2)]
    assert found[0] == found[1] and found[0]


def test_binomial_tail_is_exact():
    for hits, trials, chance in ((0, 10, 0.1), (3, 40, 0.05), (7, 9, 0.5), (5, 5, 0.2)):
        want = sum(comb(trials, i) * chance ** i * (1 - chance) ** (trials - i) for i in range(hits + 1))
        assert binomial_tail(hits, trials, chance) == pytest.approx(want)
    assert 0 <= binomial_tail(100, 1_000_000, 0.01) < 1e-100


def test_cutoffs_reject_few_good_documents(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(6000):
        good = i % 3 > 0
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        rows.append((i, None if i % 2 else "en", " ".join(words if good else [w + "##" for w in words])))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), risk=0.04).collect()
    assert all(r.kept for r in found if r.doc_id % 3)
    assert not any(r.kept for r in found if r.doc_id % 3 == 0)
    unlabelled = judge_quality(docs.limit(50), spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert all(r.kept for r in unlabelled) and set(RULES) >= {"symbols"}


def test_a_few_hundred_labels_per_stratum_prove_a_cutoff(spark):
    rarities = [(s, 0.001 * i) for s, n in (("enough", 300), ("few", 150)) for i in range(100, 100 + n)]
    found = controlled_cutoffs(spark.createDataFrame(rarities, "stratum string, rarity double")).collect()
    (chosen,) = found
    good = [r for s, r in rarities if s == "enough"]

    def safe(cutoff):
        hits = sum(r <= cutoff for r in good)
        return sum(comb(300, i) * 0.02 ** i * 0.98 ** (300 - i) for i in range(hits + 1)) <= 0.05 / 2

    assert chosen.stratum == "enough" and chosen.cutoff == max(c for c in CUTOFFS if all(safe(x) for x in CUTOFFS if x <= c))


def test_equal_addresses_in_other_spelling_are_aliases(spark):
    link = '<link rel=canonical href="{}">'
    pages = [(1, "http://b.test/2", link.format("http://a.bad/")), (2, "http://c.test/", link.format("HTTP://B.test:80/2#x")),
             (3, "https://d.test/?a=1&b=2", link.format("http://a.bad/")),
             (4, "http://e.test/", link.format("https://D.test:443?a=1&amp;b=2")), (5, "http://f.test/", link.format("http://b.test:81/2")),
             (2, "http://c.test/", link.format("HTTP://B.test:80/2#x"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = judge_urls(frame, [("block", "bad/")]).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "block"), (2, "block"), (2, "block"), (3, "block"), (4, "block"),
                                                             (5, "allow")]
    assert judge_urls(frame.limit(0), [("block", "bad/")]).count() == 0


def test_decisions_reach_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [(1, "http://a.bad/x", None), (2, "http://b.test/1", link.format("http://a.bad/x")),
             (3, "http://c.test/1#top", '<META http-equiv=refresh content="0; url=http://b.test/1">'),
             (4, "http://sub.good/", link.format("http://a.bad/y")), (5, "http://d.test/", link.format("http://a.bad/y")),
             (6, "http://a.bad/y", ""), (7, None, "<link rel=canonical href=http://a.bad/x>"), (8, "no address", None),
             (9, "http://e.test/", "<p>canonical</p>"), (10, "HTTP://Z.BAD?x", "")]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                       [("block", "bad/"), ("allow", "good/")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block",
                                                     7: "allow", 8: "allow", 9: "allow", 10: "allow"}
    redirects = spark.createDataFrame([("http://e.test/", "http://c.test/1")], "url string, target string")
    again = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad/")], redirects)
    assert again.where("page_id = 9").first().verdict == "block"


def test_every_declared_target_makes_an_alias(spark):
    link, refresh = '<link rel=canonical href="{}">', '<meta http-equiv="refresh" content="0; url=http://a.bad/">'
    pages = [(1, "http://b.test/", link.format("http://b.test/") + refresh), (2, "http://c.test/", link.format("http://[") + refresh),
             (3, "http://d.test/", link.format("http://d.test/"))]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad/")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow"}


def test_address_parts_and_targets(spark):
    urls = ["http://A.B:80/c/D?x", "//x/y", "a://b#c", None, "x://u?/p", "a\nb://H/\n?"]
    host, path = address_parts()
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(host, path).collect()
    assert [tuple(r) for r in found] == [("a.b:80", "/c/D"), ("", ""), ("b", ""), ("", ""), ("u", ""), ("h", "/\n")]
    assert declared_targets("http://a.b/c/d", '<link rel="canonical" href="../e">') == ["http://a.b/e"]
    assert declared_targets("http://a.b/", '<link rel="stylesheet" href="x"><meta charset=utf-8>') == []


def test_character_kinds_are_found_in_little_memory():
    tracemalloc.start()
    try:
        letters = character_ranges.__wrapped__("L")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 << 20  # every new worker process does this
    assert letters[:3] == [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0xAA)]
    assert (0xAC00, 0xD7A3) in letters  # one run over several blocks


def test_encoding_equals_the_reference_tokenizer(spark, rank_path):
    tiktoken = pytest.importorskip("tiktoken")
    with open(rank_path, "rb") as file:
        ranks = read_ranks(file.read())
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    texts = ["", None, "don't  stop\n\n now \x1c\x85", "<|endoftext|>", "a" * 3000, "😀 ²½ 一二"]
    texts += ["".join(chr(rng.choice([rng.randint(1, 127), rng.randint(160, 0xD7FF), rng.randint(0x10000, 0x1FFFF)]))
                      for _ in range(50)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_documents(encode_documents(docs, rank_path), rank_path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == plain.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_edits_and_appends_equal_a_fresh_encoding(rank_path):
    with open(rank_path, "rb") as file:
        encoder = PrefixEncoder(read_ranks(file.read()))
    rng = random.Random(3)
    for _ in range(100):
        data = "".join(rng.choices(["the", "ing", " ", "a", "é", "xx"], k=rng.randint(0, 90))).encode()
        last = []
        encoder.extend(data[:len(data) // 2], last)
        encoder.extend(data, last)
        a = rng.randint(0, len(data))
        b = rng.randint(a, min(len(data), a + 4))
        edited, table = encoder.replace(data, last, a, b, b"zing")
        fresh = []
        encoder.extend(edited, fresh)
        assert edited == data[:a] + b"zing" + data[b:] and table == fresh


def test_archive_round_trip(spark):
    long = "é" * 700
    pages = [(1, "http://a/\r\nb", long), (5, "http://b/", long), (3, None, long), (2, "u", "short"), (4, "u", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", "x\r\n\r\nWARC/1.1\r\n" * 100), (None, "u", "lost")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in archive_round_trip(frame, table_path(spark, "warc")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("response", None), 4: ("response", None),
        6: ("response", None), 7: ("response", None), 8: ("response", None)}
    for page_id, _, html in pages[:-1]:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[page_id].intact
    assert archive_round_trip(frame.limit(0), table_path(spark, "warc")).count() == 0


def test_repeated_page_ids_keep_one_record_per_row(spark):
    long, other = "a" * 1500, "b" * 1500
    pages = [(1, "u", long), (1, "u", long), (1, "v", other), (2, "w", long), (2, "w", "short")]
    found = archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string"), table_path(spark, "warc"))
    rows = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0, r.intact) for r in found.collect())
    assert rows == [(1, 1500, "response", 0, True), (1, 1500, "revisit", 2, True), (1, 1500, "revisit", 2, True),
                    (2, 5, "response", 0, True), (2, 1500, "response", 0, True)]


def test_oversized_payloads_come_in_chunks(spark):
    payload = os.urandom(50_000)
    records = spark.createDataFrame([(1, "u", bytearray(payload))], "record_id long, uri string, payload binary")
    archives = write_archives(with_originals(records), table_path(spark, "warc"), chunk=999)
    rows = read_archives(archives, chunk=4096).orderBy("chunk").collect()
    assert [len(r.data) for r in rows] == [4096] * 12 + [848] and b"".join(r.data for r in rows) == payload
    assert all(r.digest_so_far == hashlib.sha1(payload[:r.bytes_so_far]).hexdigest() for r in rows)
    assert [r.last for r in rows] == [False] * 12 + [True]


def test_pipeline_stages_keep_the_columns(spark, data_dir, rank_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), folder)
        assert empty.columns == docs.columns and empty.count() == 0
    result = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r.text for r in result.select("doc_id", "text").collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()


def test_pipeline_keeps_one_of_two_documents_that_are_mostly_alike(spark):
    words = [f"word{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"other{i}" for i in range(10)]),  # 90 of 110 shingles: 82%
             " ".join(words[:80] + [f"third{i}" for i in range(24)])]  # 76 of 124 with the first: 61%
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_copies(spark, docs, "").collect()} == {0, 2}


def test_pipeline_keeps_one_row_of_a_document_that_comes_twice(spark):
    rows = [(1, "a text of some words"), (1, "a text of some words"), (1, "quite other words under the same id"),
            (None, "no id"), (None, "no id"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.distinct().collect()))
