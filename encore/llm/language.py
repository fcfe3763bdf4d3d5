"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's sample; the
fewer phrases it takes, the closer the text is to that language. A suffix automaton of each
sample finds the phrases. Its transitions are laid out as one table, and many text blocks
take their next step together, so whole texts cost a few array operations per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Passages and characters per passage that each language's sample takes at most.
PASSAGES, PASSAGE_CHARS = 48, 800
#: Characters of all samples together; many languages share it evenly.
SAMPLE_CHARS = 1_000_000
#: Texts are parsed in blocks; a phrase ends where its block ends, in every language alike.
BLOCK = 128
UNKNOWN = "und"

_GAP, _STRANGE = 0, 1


def language_samples(docs: DataFrame, usable: Column) -> dict[str, str]:
    """A bounded sample of each language: passages from whole-hash-ordered labelled texts.

    Uses rows that pass ``usable`` with a language and a text. Only passages reach the
    driver: PASSAGES x PASSAGE_CHARS characters per language at most.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = docs.where(usable & F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
    chosen = (rows.select("doc_id", "lang").withColumn("_place", F.row_number().over(first))
              .where(F.col("_place") <= PASSAGES).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")))
    room = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id"), room) + 1).cast("int")
    passages = (rows.join(F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
                .select("lang", "doc_id", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage"))
                .orderBy("lang", "doc_id", "passage").collect())
    found: dict[str, list[str]] = {}
    for row in passages:
        found.setdefault(row["lang"], []).append(row["passage"])
    share = SAMPLE_CHARS // max(len(found), 1)
    return {lang: "\n".join(parts)[:share] for lang, parts in found.items()}


class CrossParser:
    """Counts the phrases that texts need in each language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        points = {lang: self._points(samples[lang]) for lang in self.languages}
        known = np.unique(np.concatenate([*points.values(), np.zeros(0, np.uint32)]))
        known = known[self.letters[known]]
        self.codes = np.where(self.letters, _STRANGE, _GAP).astype(np.uint8 if len(known) < 250 else np.uint16)
        self.codes[known] = np.arange(2, len(known) + 2)
        self.width = len(known) + 3
        self.pad = self.width - 1
        lengths = {lang: self._gapless(self.codes[p]) for lang, p in points.items()}
        self.tables = [self._table(lengths[lang]) for lang in self.languages]
        # A phrase costs the same in every language: a short sample must not be a cheap one.
        longest = max((len(found) for found in lengths.values()), default=2)
        self.costs = np.full(len(self.languages), np.log2(max(longest, 2)))

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)

    @staticmethod
    def _gapless(codes: np.ndarray) -> np.ndarray:
        """One gap between words, whatever stands between them."""
        if len(codes) == 0:
            return codes
        return codes[(codes != _GAP) | np.append(True, codes[:-1] != _GAP)]

    def _table(self, sample: np.ndarray) -> np.ndarray:
        """Next row start for (row start + code), doubled; odd where a new phrase begins."""
        steps, link, length, last = [{}], [-1], [0], 0
        for c in sample.tolist():
            state = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in steps[p]:
                steps[p][c] = state
                p = link[p]
            if p >= 0:
                q = steps[p][c]
                if length[p] + 1 == length[q]:
                    link[state] = q
                else:
                    copy = len(steps)
                    steps.append(dict(steps[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = link[state] = copy
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = copy
                        p = link[p]
            last = state
        table = np.empty((len(steps), self.width), np.int32)
        table[:] = 1  # a character that the sample lacks is a phrase of its own
        for c, state in steps[0].items():
            table[:, c] = 2 * state * self.width + 1
        for state, outgoing in enumerate(steps):
            for c, follower in outgoing.items():
                table[state, c] = 2 * follower * self.width + (state == 0)
        table[:, self.pad] = 0
        return table.ravel()

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text (rows) in each language (columns), and which texts have letters."""
        blocks, owner, lettered = [], [], np.zeros(len(texts), bool)
        for k, text in enumerate(texts):
            codes = self._gapless(self.codes[self._points(text)]) if isinstance(text, str) else ()
            lettered[k] = len(codes) > 0 and bool((codes != _GAP).any())
            if lettered[k] and self.languages:
                n = -(-len(codes) // BLOCK)
                padded = np.full(n * BLOCK, self.pad, self.codes.dtype)
                padded[:len(codes)] = codes
                blocks.append(padded.reshape(n, BLOCK))
                owner.append(np.full(n, k))
        counts = np.zeros((len(texts), len(self.languages)))
        if blocks:
            columns = np.ascontiguousarray(np.concatenate(blocks).T).astype(np.int32)
            owners = np.concatenate(owner)
            for which, table in enumerate(self.tables):
                row, count = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
                for column in columns:
                    step = table.take(row + column)
                    count += step & 1
                    row = step >> 1
                counts[:, which] = np.bincount(owners, count, len(texts))
        return counts, lettered

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the evidence, 0 to 1."""
        counts, lettered = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = counts * self.costs
        winner = bits.argmin(1)
        lead = bits - bits.min(1, keepdims=True)
        score = 1.0 / np.exp2(-np.minimum(lead, 60.0)).sum(1)
        return ([self.languages[w] if ok else UNKNOWN for w, ok in zip(winner, lettered)],
                np.where(lettered, score, 0.0))


#: Characters parsed together; bounds the memory of a step.
_TOGETHER = 2_000_000


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text) if isinstance(text, str) else 0
        if size >= _TOGETHER:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def language_of(spark: SparkSession, samples: dict[str, str], text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a whole text.

    A text that is null or has no letters is "und" with score 0, as is every text if there
    are no samples. Ties go to the language that comes first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(samples)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = CrossParser(shared.value)
        for texts in batches:
            found = [parser.best(p) for p in _portions(list(texts))]
            yield pd.DataFrame({"lang_pred": [lang for langs, _ in found for lang in langs],
                                "score": np.concatenate([s for _, s in found] or [np.zeros(0)])})

    return identify(text)
