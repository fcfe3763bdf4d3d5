"""How the wording of each source differs from the other sources of its language.

A language keeps the terms found in enough of its documents. Every source, and the language
as a whole, gives each kept term a smoothed probability in whole billionths, so all sums are
exact. Two reports follow: how far each two sources of a language lie apart, and which terms
a source uses far more than its language does.

Most terms of a source share their pair of counts (in the source, in the language) with many
others, and the difference depends on these two numbers alone. So cells of equal counts are
ranked, not terms, and only the cells that reach the top are expanded into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import LOWER_WORD_CHARS, encoded

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 30
#: Added to every count, so no term has probability zero.
SMOOTHING = 5
TOP_TERMS = 50

#: A-Z become a-z, and every other ASCII character than a letter becomes a space.
_LETTERS = bytes(32 if chr(c).isdigit() and c < 128 else c for c in LOWER_WORD_CHARS)
#: Distinct terms a task holds before it passes their counts on.
_HELD_TERMS = 400_000


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term per language and source; a group without terms gives one row without a term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, source), found in counts.items():
            met = documents[lang, source]
            terms = [None, *(term.decode() for term in found)]
            yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": [0, *found.values()],
                                "n_docs": [0, *(met[term] for term in found)]})
        counts.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = encoded(text).translate(_LETTERS).split()
            own = counts[lang, source]
            held -= len(own)
            own.update(terms)
            held += len(own)
            documents[lang, source].update(set(terms))
            if held > _HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and n_docs; every group also has one row with a null term."""
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*blank).mapInPandas(_count_terms, "lang STRING, source STRING, term STRING, n BIGINT, n_docs BIGINT")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), exactly: decimals hold what a BIGINT cannot."""
    share = F.expr("CAST(1000000000 AS DECIMAL(10, 0))") * (count + SMOOTHING).cast("decimal(19,0)")
    return 1 + F.call_function("div", share, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of absolute differences over all kept terms for every two sources of a language.

    ``kept`` has lang, term, source and p (probabilities of terms a source uses); ``groups`` has
    lang, source and p_none, the probability of a term it never uses. The result has a row for
    every two sources, so the list of sources, which all tasks get, is its square root in size.
    """
    spark = kept.sparkSession
    known: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.select("lang", "source", "p_none").orderBy("lang", "source").collect():
        names, unused = known.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        unused.append(row["p_none"])
    shared = spark.sparkContext.broadcast(known)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                names, unused = shared.value[lang]
                number = {name: k for k, name in enumerate(names)}
                total = totals.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                at_once = max(1, 2_000_000 // len(names))
                for start in range(0, len(rows), at_once):
                    some = rows.iloc[start:start + at_once]
                    p = np.tile(np.array(unused, np.int64), (len(some), 1))
                    for k, uses in enumerate(some["uses"]):
                        for use in uses:
                            p[k, number[use["source"]]] = use["p"]
                    for k in range(len(names)):
                        total[k] += np.abs(p - p[:, k:k + 1]).sum(axis=0)
        for lang, total in totals.items():
            names = shared.value[lang][0]
            for k, name in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names, "value": total[k]})

    used = kept.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses"))
    summed = (used.mapInPandas(add_up, "lang STRING, source STRING, item STRING, value BIGINT")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    # Languages without kept terms have distances of zero.
    every = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    return (every.where(F.col("source") != F.col("item")).join(summed, ["lang", "source", "item"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))


def marked_terms(kept: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms of each source that most exceed their language's probability.

    ``kept`` has lang, source, term, n and p, lang_n and lang_p. Terms of equal value follow in
    the order of their UTF-8 bytes.
    """
    group, cell = ["lang", "source"], ["lang", "source", "n", "lang_n"]
    cells = (kept.where(F.col("p") > F.col("lang_p")).groupBy(*cell)
             .agg(F.count(F.lit(1)).alias("terms"), F.first(F.col("p") - F.col("lang_p")).alias("value")))
    # Each value holds a term at least, so no more than ``top`` values can matter.
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = (cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
              .withColumn("before", F.sum("terms").over(best) - F.col("terms")).where(F.col("before") < top))
    chosen = cells.join(values.select(*group, "value"), [*group, "value"]).select(*cell, "value")
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "term")
    return (kept.join(chosen, cell).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "source", F.col("term").alias("item"), "value", "rank"))


def source_audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank of both reports.

    ``docs`` has text, lang and source; nulls count as empty strings, other columns are ignored.
    Part "pair" lists each other source of the language by distance, part "term" the source's
    own terms. A source without terms still has its distances; an empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.where(F.col("term").isNotNull())
    vocabulary = (terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("_docs"))
                  .where(F.col("_docs") >= least_documents).drop("_docs"))
    used = stored(terms.select("lang", "source", "term", "n").join(vocabulary, ["lang", "term"]), "source-terms")
    size = (used.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
            .groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total")))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where(F.col("term").isNull()).select("lang", "source")
              .join(size, "lang", "left").join(totals, ["lang", "source"], "left")
              .na.fill(0, ["n_terms", "lang_total", "total"]))
    groups = stored(groups.withColumn("p_none", F.when(F.col("n_terms") > 0, probability(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0)), "source-groups")
    kept = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n", probability(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        probability(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_p"))
    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(kept, groups).withColumn("rank", F.row_number().over(farthest))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(marked_terms(kept, top).withColumn("part", F.lit("term")).select(*columns)))
