"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces go in by falling length, each to the open sequence whose weighted
residual capacities are smallest after it, under every constraint.

How pieces of equal length are told apart does not matter for the fit, so the plan is made
for the counts per length: at most one row per length, whatever the corpus holds. Each
piece then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.storage import stored

END_OF_TEXT = 2


@dataclass(frozen=True)
class Limits:
    """Capacities of a sequence, and the weight of each one's residual in the choice."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: tiktoken fails on white space of about a million characters; texts from this length on are not given to it.
_LONG_TEXT = 500_000


def byte_level_encoder(definition: str) -> Callable[[str], list[int]]:
    """Encoder for a byte-level BPE tokenizer file (the JSON of the ``tokenizers`` library).

    Such a vocabulary lists its merges in the order of its ids, so the ids are merge ranks
    as well and tiktoken gives the same ids several times faster. Very long texts, and texts
    that name an added token (which becomes that token's id), go to ``tokenizers`` itself.
    """
    content = json.loads(definition)
    whole = Tokenizer.from_str(definition)
    special = {token["content"] for token in content["added_tokens"]}
    # The file writes printable Latin-1 bytes as themselves and the other bytes from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    byte = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) >= _LONG_TEXT or any(name in text for name in special):
            return whole.encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first if need be."""
    first = length % most or most
    return [(0, min(first, length))] + [(s, most) for s in range(first, length, most)]


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = 1024) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids (little-endian 32-bit).

    A null text is empty; every document ends with the end-of-text id. ``part`` and
    ``place`` number the pieces of a length within their task.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches):
        encode, met, part = byte_level_encoder(definition.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            ids_of, texts = batch.column("doc_id"), batch.column("text")
            for at in range(0, len(batch), 500):
                rows = []
                for k, text in enumerate(texts[at:at + 500].to_pylist(), at):
                    ids = np.array([*(encode(text) if text else ()), END_OF_TEXT], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), most)):
                        rows.append((k, piece, start, length, ids[start:start + length].tobytes(), part, met[length]))
                        met[length] += 1
                own, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids_of.take(pa.array(own, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, kinds))], names)

    names = ["doc_id", "piece", "start", "length", "ids", "part", "place"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, piece int, start long, length long, ids binary, part int, place long")


def best_fit(counts: dict[int, int], limits: Limits = Limits()) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts`` pieces of each length, as (piece lengths, number of sequences).

    Sequences with equal contents are handled together, so the work depends on the
    number of different lengths, not of pieces.
    """
    scale = np.array(limits.weights) / (limits.tokens, limits.documents, limits.attention)
    room = np.zeros((1024, 3))
    number = np.zeros(1024, np.int64)
    content: list[tuple[int, ...]] = []

    def add(pieces: tuple[int, ...], left: np.ndarray, n: int) -> None:
        nonlocal room, number
        if len(content) == len(number):
            room, number = np.vstack([room, np.zeros_like(room)]), np.append(number, np.zeros_like(number))
        room[len(content)], number[len(content)] = left, n
        content.append(pieces)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        need = np.array([length, 1, length * length], float)
        if (need > (limits.tokens, limits.documents, limits.attention)).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        while left:
            n = len(content)
            fits = np.flatnonzero((room[:n] >= need).all(1) & (number[:n] > 0))
            if len(fits):
                rest = (room[fits] - need) * scale
                best = fits[np.argmin((rest * rest).sum(1))]
                many = min(left, int(number[best]))
                number[best] -= many
                add((*content[best], length), room[best] - need, many)
                left -= many
                continue
            whole = np.array([limits.tokens, limits.documents, limits.attention], float)
            each = int(min(whole // need))
            for size, many in ((each, left // each), (left % each, 1)):
                if size and many:
                    add((length,) * size, whole - size * need, many)
            left = 0
    return [(pieces, int(n)) for pieces, n in zip(content, number) if n]


def pack(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Stored pieces with their ``sequence_id`` and ``offset`` in it.

    ``pieces`` must be a stored table of ``token_pieces`` rows (other columns are kept),
    as the numbers that it holds have to stay the same while the plan is made.
    """
    tasks = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select(F.col("length").alias("_length"), F.col("part").alias("_part"),
                         F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    taken, first, rows = Counter(), 0, []
    for lengths, many in best_fit(counts, limits):
        offset = 0
        for length in lengths:
            rows.append((length << 44 | taken[length], first, offset))
            taken[length] += many
            offset += length
        first += many
    plan = np.array(sorted(rows) or [(0, 0, 0)], np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 44) | number.to_numpy(np.int64)
        row = shared.value[np.searchsorted(shared.value[:, 0], key, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 1] + key - row[:, 0], "offset": row[:, 2]})

    joined = pieces.join(tasks, (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part")))
    return (joined.withColumn("_place", placed("length", F.col("_before") + F.col("place")))
            .select(*(c for c in pieces.columns if c not in ("part", "place")), "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits()) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_file, limits.tokens)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return pack(pieces, limits).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
