"""Near-duplicate documents by SetSketch registers over word shingles.

Each distinct shingle set gets registers: exponentially spaced levels of truncated minima,
mergeable, and equal between two sets with about the probability of their similarity.
Bands of registers bring similar sets together. Inside a band the sets are sorted by the
registers that follow, and each meets its next neighbours only, so a band full of copies
costs as much per set as any other. Pairs are estimated from both sets' registers by
maximum likelihood, and the promising ones are confirmed on the full shingle sets.

Copies with equal sets are one node throughout. After a first pass the best-linked set of
each component meets every set outside it with which it shares a band, until nothing new
is linked. Bands that then still hold several components, such as texts of one template that
are almost similar enough, are finished by prefix filtering: sets that reach the threshold
share one of their rarest shingles, and every pair that does is compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import LOWER_ASCII, combine, encoded, shingles, word_codes
from encore.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Registers per set, and how many of them, one after another, make a band.
REGISTERS, BAND_ROWS, BANDS = 120, 5, 24
NEIGHBOURS = 4
#: Base and rate of the register levels; levels are 16-bit.
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: Pairs estimated this far below the threshold are not compared in full (over four standard errors).
ESTIMATE_SLACK = 0.15
#: Counters of shingle frequency; shingles that share one only make the order less sharp.
FREQUENCY_SLOTS = 1 << 18

_SEEDS = np.random.default_rng(20).integers(1, 2 ** 63, (2, REGISTERS), np.uint64) | np.uint64(1)


def text_shingles(text: str | None) -> np.ndarray:
    """Sorted codes of a text's distinct five-word shingles, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    return shingles(word_codes(encoded(text).translate(LOWER_ASCII).split()), SHINGLE_WORDS)


def registers(codes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of shingle codes."""
    least = np.full(REGISTERS, 2 ** 64 - 1, np.uint64)
    for k in range(0, len(codes), 256):
        np.minimum(least, ((codes[k:k + 256, None] ^ _SEEDS[0]) * _SEEDS[1]).min(0), out=least)
    minimum = -np.log1p(-np.minimum(least.astype(np.float64) / 2.0 ** 64, 1 - 1e-16)) / RATE
    level = np.floor(1 - np.log(np.maximum(minimum, 1e-300)) / np.log(BASE))
    return np.clip(level, 0, TOP).astype(np.uint16)


def similarity_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs from both register rows and set sizes.

    Uses how many registers are larger in the one, larger in the other, and equal.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def larger(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = np.maximum(larger(u - v * grid), 1e-12), np.maximum(larger(v - u * grid), 1e-12)
    likelihood = above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))
    return np.take_along_axis(grid, likelihood.argmax(1)[:, None], 1)[:, 0]


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_high, set_low, registers): the two codes name the shingle set."""
    @F.pandas_udf("n_shingles long, set_high long, set_low long, registers binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            codes = text_shingles(text)
            names = [int(np.bitwise_xor.reduce(combine(codes, codes + np.uint64(k))).astype(np.int64))
                     if len(codes) else 0 for k in (1, 2)]
            rows.append((len(codes), *names, registers(codes).astype(">u2").tobytes()))
        return pd.DataFrame(rows, columns=["n_shingles", "set_high", "set_low", "registers"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), sketched("text").alias("_sketch"))
            .select("doc_id", "_sketch.*"))


def _register_rows(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), ">u2").reshape(-1, REGISTERS).astype(np.uint16)


def band_rows(sets: DataFrame) -> DataFrame:
    """(band, next_high, next_low, node): a band's code, the registers after it, and the set."""
    def work(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                some = batch.iloc[at:at + 2000]
                level = _register_rows(some["registers"]).astype(np.uint64)
                for band in range(BANDS):
                    own = np.roll(level, -band * (REGISTERS // BANDS), 1)
                    code = combine(*own[:, :BAND_ROWS].T, np.full(len(own), band, np.uint64))
                    after = [sum(own[:, s + k] << np.uint64(48 - 16 * k) for k in range(4)).astype(np.int64)
                             for s in (BAND_ROWS, BAND_ROWS + 4)]
                    yield pd.DataFrame({"band": code.astype(np.int64), "next_high": after[0], "next_low": after[1],
                                        "node": some["node"].to_numpy()})

    return sets.select("node", "registers").mapInPandas(work, "band long, next_high long, next_low long, node long")


def neighbour_pairs(bands: DataFrame) -> DataFrame:
    """Distinct (a, b) of sets that share a band and lie close to each other in its order."""
    def work(batches):
        tail = None
        for batch in batches:
            batch = batch[["band", "node"]]
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            band, node, old = rows["band"].to_numpy(), rows["node"].to_numpy(), len(rows) - len(batch)
            for step in range(1, NEIGHBOURS + 1):
                late = np.arange(max(old, step), len(rows))
                late = late[(band[late] == band[late - step]) & (node[late] != node[late - step])]
                if len(late):
                    x, y = node[late], node[late - step]
                    yield pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y)})
            tail = rows.tail(NEIGHBOURS)

    order = ["band", "next_high", "next_low", "node"]
    return (bands.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(work, "a long, b long").distinct())


def full_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, codes): all shingle codes of the documents that occur in ``pairs``."""
    @F.pandas_udf("array<long>")
    def codes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_shingles(text).astype(np.int64))

    # The wanted ids grow with the corpus, so they are joined by a shuffle at every size.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("_node")).distinct().hint("merge")
    return (docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_node"), "left_semi")
            .select(F.col("doc_id").alias("node"), codes("text").alias("codes")))


def confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` Jaccard similarity."""
    def side(name):
        return sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                           F.col("registers").alias(f"r_{name}"))

    @F.pandas_udf("double")
    def estimate(ra: pd.Series, rb: pd.Series, na: pd.Series, nb: pd.Series) -> pd.Series:
        if ra.empty:
            return pd.Series([], dtype=float)
        return pd.Series(similarity_estimate(_register_rows(ra), _register_rows(rb), na.to_numpy(float), nb.to_numpy(float)))

    likely = pairs.join(side("a"), "a").join(side("b"), "b")
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    likely = (likely.where(100 * smaller >= percent * larger)
              .where(estimate("r_a", "r_b", "n_a", "n_b") >= percent / 100 - ESTIMATE_SLACK).select("a", "b"))
    likely = stored(likely, "likely-pairs")

    both = (likely.join(full.select(F.col("node").alias("a"), F.col("codes").alias("_x")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("codes").alias("_y")), "b"))
    shared = F.size(F.array_intersect("_x", "_y"))
    return (both.where(100 * shared >= percent * (F.size("_x") + F.size("_y") - shared))
            .select("a", "b").distinct())


def undecided(bands: DataFrame, components: DataFrame) -> DataFrame:
    """(node, component) of sets in bands where several components and unmet pairs remain."""
    placed = (bands.select("band", "node").join(components, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")))
    crowded = (placed.groupBy("band").agg(F.count("*").alias("_n"), F.min("component").alias("_a"), F.max("component").alias("_b"))
               .where((F.col("_n") > NEIGHBOURS + 1) & (F.col("_a") < F.col("_b"))).select("band"))
    return placed.join(crowded, "band").select("node", "component").distinct()


def rare_shingles(full: DataFrame, percent: int) -> DataFrame:
    """(node, component, n, place, code): each set's rarest shingles, as many as a link needs.

    Two sets whose similarity reaches ``percent`` have one of these in common. That holds for
    any order of shingles that is the same for all sets; rare ones first make few pairs.
    """
    def count(batches):
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for codes in batch["codes"]:
                total += np.bincount(codes & (FREQUENCY_SLOTS - 1), minlength=FREQUENCY_SLOTS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counted = full.select("codes").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    frequency[counted["slot"].to_numpy(np.int64)] = counted["n"]
    shared = full.sparkSession.sparkContext.broadcast(frequency)

    @F.pandas_udf("array<long>")
    def rarest(sets: pd.Series) -> pd.Series:
        def first(codes):
            order = np.lexsort((codes, shared.value[codes & (FREQUENCY_SLOTS - 1)]))
            return codes[order[:len(codes) - -(-percent * len(codes) // 100) + 1]]
        return sets.map(first)

    return full.select("node", "component", F.size("codes").alias("n"), F.posexplode(rarest("codes")).alias("place", "code"))


def rare_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) of sets of different components that a common rare shingle lets reach ``percent``."""
    holders = rare.select("code", "component").distinct()
    several = holders.groupBy("code").count().where("count > 1").select("code")
    rare = stored(rare.join(several, "code"), "rare-shingles")
    x, y = (rare.select("code", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "n", "place"))) for side in "xy")
    # With their first common shingle at these places, two sets share at most what follows in the shorter rest.
    most = F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y"))
    return (x.join(y, "code")
            .where((F.col("component_x") < F.col("component_y"))
                   & ((100 + percent) * most >= percent * (F.col("n_x") + F.col("n_y"))))
            .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Documents are linked when 100 x shared shingles >= ``percent`` x all shingles of both;
    a component is named by its least doc_id, which is the one kept. Null and empty texts
    are linked with nothing. A row without doc_id has no component and is kept; rows that
    repeat a doc_id are one document.
    """
    sketches = stored(sketch(docs), "sketches")
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(named.groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "shingle-set-names")
    # Different sets can reach the threshold only if both have this many shingles.
    least = -(-percent // (100 - percent))
    large = sets.where(F.col("n_shingles") >= least)

    bands = stored(band_rows(large), "bands")
    pairs = stored(neighbour_pairs(bands), "neighbours")
    full = stored(full_sets(docs, pairs), "shingle-sets")
    links = stored(confirmed(pairs, large, full, percent), "links")
    # Every set that shares a band with a hub has a neighbour there, so its full set is at hand.
    while True:
        components = stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "components")
        degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
        hubs = (degree.join(components, "node").groupBy("component")
                .agg(F.max_by("node", F.struct("count", "node")).alias("hub")))
        met = (bands.join(hubs, F.col("node") == F.col("hub")).select("band", "hub", F.col("component").alias("_of"))
               .join(bands.select("band", "node"), "band").join(components, "node", "left")
               .where(F.coalesce("component", F.lit(-1)) != F.col("_of"))
               .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
        more = stored(confirmed(met, large, full, percent), "links")
        if more.isEmpty():
            break
        links = links.unionByName(more)
    rest = stored(full.join(undecided(bands, components), "node"), "undecided")
    if not rest.isEmpty():
        more = stored(confirmed(rare_pairs(rare_shingles(rest, percent), percent), large, full, percent), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            components = stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "components")

    of_set = (sets.join(components, "node", "left")
              .select(F.col("set_high").alias("_high"), F.col("set_low").alias("_low"),
                      F.coalesce("component", "node").alias("_component")))
    joined = sketches.join(of_set, (F.col("set_high") == F.col("_high")) & (F.col("set_low") == F.col("_low"))
                           & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"),
                         F.coalesce(F.coalesce("_component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
