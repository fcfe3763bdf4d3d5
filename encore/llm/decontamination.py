"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

Benchmark items are cut into windows of consecutive words. For the last two words of a
text window a shift table tells how far the search may jump because no benchmark window
can end sooner; where it cannot jump, the windows with that ending are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import LOWER_WORD_CHARS, encoded

WINDOW = 10
#: Most benchmark characters that are broadcast at once; more are searched in several passes.
PASS_CHARS = 8_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all other characters beyond ASCII."""
    return encoded(text).translate(LOWER_WORD_CHARS).split()


class WindowSearch:
    """Shift and suffix tables of all windows of the given (item id, text) rows.

    An item with fewer words than a window is one window; one without words has none.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.windows: dict[int, dict[tuple[bytes, ...], set]] = {}
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                self.windows.setdefault(size, {}).setdefault(tuple(words[k:k + size]), set()).add(item)
        self.tables = []
        for size, windows in sorted(self.windows.items()):
            block = min(2, size)
            shift: dict[tuple[bytes, ...], int] = {}
            for w in windows:
                for end in range(block, size + 1):
                    ending = w[end - block:end]
                    shift[ending] = min(shift.get(ending, size), size - end)
            self.tables.append((size, block, shift, windows))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Positions of the words inside any occurrence, and the items that occur."""
        inside, items = np.zeros(len(words), bool), set()
        for size, block, shift, windows in self.tables:
            jump = size - block + 1
            end, last = size, len(words)
            while end <= last:
                step = shift.get(tuple(words[end - block:end]), jump)
                if step:
                    end += step
                    continue
                found = windows.get(tuple(words[end - size:end]))
                if found:
                    inside[end - size:end] = True
                    items |= found
                end += 1
        return np.flatnonzero(inside), items


def _search(items: list[tuple[str | None, str | None]], docs: DataFrame, text: Column) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = WindowSearch(shared.value)
        for texts in batches:
            rows = []
            for value in texts:
                words = words_of(value)
                hits, found = tables.find(words)
                rows.append((len(words), hits.astype(np.int32), sorted(i for i in found if i is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search(text)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str = "found") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, hits (word positions) and items (ids as text).

    Null and empty texts have no words; an item without an id marks words but is not
    listed; repeated items count once. The benchmark is measured first: up to PASS_CHARS
    characters are broadcast, a larger one is searched part by part over stored results.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(size // PASS_CHARS) + 1
    own = docs.columns
    for part in range(parts):
        chosen = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull())
        if parts > 1:
            chosen = chosen.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        docs = stored(docs, "benchmark-hits") if part else docs
        found = _search([tuple(r) for r in chosen.distinct().collect()], docs, docs["text"])
        if part == 0:
            docs = docs.withColumn(name, found)
            continue
        docs = docs.withColumn("_more", found)
        docs = docs.select(*own, F.struct(
            F.col(f"{name}.n_words"), F.array_union(f"{name}.hits", "_more.hits").alias("hits"),
            F.array_union(f"{name}.items", "_more.items").alias("items")).alias(name))
    return docs
