"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import mix, text_slices, word_blocks
from roadstat.sources.tables import table_location

RISK = 0.02  # largest share of good documents that the rules together may reject in a stratum
CONFIDENCE = 0.95  # probability that the limit holds in every stratum
STEPS = 50  # values told apart for each measure, evenly spaced from 0 to 1
# Cutoffs tried, from lenient to strict: a document goes if no more than this share of its stratum is as extreme.
CUTOFFS = [0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True

# Each rule's measure lies between 0 and 1; high values are suspicious.
RULES = {
    "symbols": "least(n_symbols / greatest(n_words, 1), 1.0D)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, capitals and repeats."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

    def measure(batches):
        for batch in text_slices(batches):
            found = []
            for block in word_blocks(batch.column("text")):
                def per_row(flags):
                    return np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])

                space = np.isin(block.data, (9, 10, 11, 12, 13, 32))
                begins = (block.data & 0xC0) != 0x80  # the first byte of a character
                lines = [[x for x in block.data[a:b].tobytes().split(b"\n") if x.strip()]
                         for a, b in zip(block.offsets, block.offsets[1:])]
                n_lines = np.array([len(x) for x in lines])
                found.append(np.stack([
                    np.diff(block.bounds), per_row(begins & ~space), per_row(_SYMBOL[block.data]), n_lines,
                    n_lines - [len(set(x)) for x in lines], repeated_words(block), per_row(_UPPER[block.data])]))
            values = np.concatenate([np.empty((len(names), 0), np.int64), *found], axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *map(pa.array, values)],
                                             names=["doc_id", "stratum", *names])

    return in_small_batches(docs).mapInArrow(measure, "doc_id long, stratum string, " + ", ".join(f"{n} long" for n in names))


def repeated_words(block, width: int = 3) -> np.ndarray:
    """Words of each text that lie in a run of ``width`` words found twice or more in it."""
    words, row = block.hashes(), np.repeat(np.arange(block.rows), np.diff(block.bounds))
    if len(words) < width:
        return np.zeros(block.rows, dtype=np.int64)
    key = row[width - 1:].astype(np.uint64)
    for i in range(width):
        key = mix(key * np.uint64(31) + words[i:len(words) - width + 1 + i])
    inside = row[width - 1:] == row[:len(row) - width + 1]
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    repeated = inside & (np.bincount(which, weights=inside, minlength=len(count))[which] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(width):
        covered[i:len(words) - width + 1 + i] |= repeated
    return np.bincount(row, weights=covered, minlength=block.rows).astype(np.int64)


def binomial_tail(hits: int, trials: int, chance: float) -> float:
    """Probability of at most ``hits`` successes in ``trials`` with the given chance."""
    if hits >= trials:
        return 1.0
    i = np.arange(1, hits + 1)
    logs = trials * np.log1p(-chance) + np.concatenate(
        [[0.0], np.cumsum(np.log((trials - i + 1) / i) + np.log(chance / (1 - chance)))])
    return float(min(1.0, np.exp(logs - logs.max()).sum() * np.exp(logs.max())))


def _step(rule: str) -> Column:
    return F.ceil(F.expr(RULES[rule]) * STEPS).cast("int")


def with_rarity(measures: DataFrame) -> DataFrame:
    """Add ``rarities``, for every rule the share of the stratum's documents that are at least as extreme.

    Labels play no part in it, so it may serve as a score that labelled
    documents test.  At most ``STEPS + 1`` shares per rule describe a stratum.
    """
    steps = F.create_map(*[x for rule in RULES for x in (F.lit(rule), _step(rule))])
    counts = measures.select("stratum", F.explode(steps).alias("rule", "step")).groupBy("stratum", "rule", "step").count()
    rule = Window.partitionBy("stratum", "rule")
    above = F.sum("count").over(rule.orderBy(F.desc("step")))
    shares = counts.select("stratum", F.struct("rule", "step").alias("at"), (above / F.sum("count").over(rule)).alias("share")) \
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("at", "share"))).alias("shares"))
    rarity = [F.col("shares")[F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step"))] for rule in RULES]
    return measures.join(shares, "stratum").withColumn("rarities", F.array(*rarity)).drop("shares")


def controlled_cutoffs(good: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """The strictest safe cutoff of every stratum: ``stratum, cutoff``.

    ``good`` holds ``stratum, rarity`` of documents known to be good; those with
    a rarity up to the cutoff would be rejected.  Cutoffs are tried from lenient
    to strict while an exact binomial test shows that no more than ``risk`` of
    the good documents are rejected.  Testing in that fixed order needs no
    correction along the way; the error allowed is divided over the strata.  A
    stratum without a safe cutoff has none.
    """
    counts = stored(good.groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("rarity") <= c).alias(f"n{i}") for i, c in enumerate(CUTOFFS)]),
        "good-counts")
    error = (1 - confidence) / max(1, counts.count())

    def choose(batches):
        for rows in batches:
            cutoffs = []
            for row in rows.itertuples():
                cutoffs.append(None)
                for i, cutoff in enumerate(CUTOFFS):
                    if binomial_tail(int(getattr(row, f"n{i}")), int(row.n), risk) > error:
                        break
                    cutoffs[-1] = cutoff
            yield pd.DataFrame({"stratum": rows["stratum"], "cutoff": pd.array(cutoffs, dtype="Float64")})

    return counts.mapInPandas(choose, "stratum string, cutoff double").where("cutoff is not null")


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """Judge every document by fixed base rules, then by risk-controlled cutoffs.

    The base rules reject documents of fewer than 50 words, and those with more
    than half of their words in repeated three-word runs.  Of the others, those
    go whose most extreme measure is rarer in their stratum than its cutoff.
    One cutoff for all measures needs fewer labels than one for each.  The
    strata are the languages; ``labels`` (``doc_id, quality``) marks good
    documents with 1.

    Returns the measures, ``base_failed``, ``failed_rules`` and ``kept`` for
    every document.  A null text counts as empty.  A document without an id is
    judged like others, but can't be a labelled one.
    """
    measures = stored(text_measures(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
        F.col("text").cast("string"))), "text-measures") \
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    scored = with_rarity(measures.where("not base_failed"))
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    cutoffs = controlled_cutoffs(scored.join(good, "doc_id", "left_semi").select(
        "stratum", F.array_min("rarities").alias("rarity")), risk, confidence)
    failed = F.array_compact(F.array(*[F.when(F.col("rarities")[i] <= F.col("cutoff"), F.lit(rule))
                                       for i, rule in enumerate(RULES)]))
    none = F.array().cast("array<string>")
    judged = scored.join(cutoffs, "stratum", "left").withColumn("failed_rules", F.coalesce(failed, none)) \
        .unionByName(measures.where("base_failed").withColumn("failed_rules", none), allowMissingColumns=True)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table, with cutoffs from the ``labels`` table."""
    return judge_quality(spark.read.parquet(table_location(folder, "documents")),
                         spark.read.parquet(table_location(folder, "labels")))
