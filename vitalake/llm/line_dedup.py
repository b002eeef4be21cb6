"""Lines that many documents share, removed everywhere but in the last document that has them.

Two Bloom filters hold the lines seen in one document and in at least two.
Each task fills its own pair; where pairs are merged, bits set in both first
filters enter the second.  Only lines that the second filter may hold are
shuffled, as digests, and counted exactly.  The filters have a fixed size: a
fuller one lets more lines through to the exact count and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import WHITE_SPACE
from vitalake.session import saved

#: Bits of each filter; both take 32 MB and serve about ten million lines well.
FILTER_BITS = 1 << 27
PIECE_BYTES = 1 << 17


def line_digest(line: str, least_length: int) -> bytes | None:
    """Digest of a line without white space around it and in lower case (ASCII); none for short lines."""
    key = line.strip(WHITE_SPACE)
    return blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= least_length else None


def distinct_digests(text: str | None, least_length: int) -> set[bytes]:
    return {d for line in (text or "").split("\n") if (d := line_digest(line, least_length))}


def _bits(digests: list[bytes], size: int) -> np.ndarray:
    """The two bits of each digest."""
    return (np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) % np.uint64(size)).astype(np.int64)


def _filled(least_length: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, bool), np.zeros(size, bool)
        for batch in batches:
            digests = sorted(d for text in batch["text"].to_pylist() for d in distinct_digests(text, least_length))
            if digests:
                bits = _bits(digests, size)
                again = np.array([False, *(a == b for a, b in zip(digests, digests[1:], strict=False))])
                twice[bits[again | once[bits].all(axis=1)]] = True
                once[bits] = True
        packed = [np.packbits(f).reshape(-1, min(PIECE_BYTES, size // 8)) for f in (once, twice)]
        used = np.flatnonzero(packed[0].any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(
            pa.array([zlib.compress(f[k].tobytes(), 1) for k in used], pa.binary()) for f in packed)], ["piece", "once", "twice"])
    return run


def _merged(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    (once_a, twice_a), (once_b, twice_b) = ([np.frombuffer(zlib.decompress(f), np.uint8) for f in pair] for pair in (a, b))
    return zlib.compress((once_a | once_b).tobytes(), 1), zlib.compress((twice_a | twice_b | once_a & once_b).tobytes(), 1)


def seen_twice(texts: DataFrame, least_length: int, size: int = FILTER_BITS) -> np.ndarray:
    """The second filter, as packed bits: every line of two documents is in it, and few others are."""
    pieces = texts.mapInArrow(_filled(least_length, size), "piece int, once binary, twice binary")
    merged = pieces.rdd.map(lambda r: (r[0], (bytes(r[1]), bytes(r[2])))).reduceByKey(_merged).mapValues(lambda pair: pair[1])
    found = np.zeros((-(-size // 8 // PIECE_BYTES), min(PIECE_BYTES, size // 8)), np.uint8)
    for piece, twice in merged.collect():
        found[piece] = np.frombuffer(zlib.decompress(twice), np.uint8)
    return found.ravel()


def _suspects(least_length: int, size: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            rows, digests = [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                own = sorted(distinct_digests(text, least_length))
                rows += [i] * len(own)
                digests += own
            if digests:
                bits = _bits(digests, size)
                held = np.flatnonzero((twice[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).all(axis=1))
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array([rows[k] for k in held], pa.int64())),
                                                  pa.array([digests[k] for k in held], pa.binary())], ["key", "line"])
    return run


def _without(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, lines in zip(batch["text"].to_pylist(), batch["dropped"].to_pylist(), strict=True):
                own, gone = (text or "").split("\n"), set(lines or ())
                left = [line for line in own if line_digest(line, least_length) not in gone] if gone else own
                texts.append("\n".join(left))
                counts.append(len(own))
                dropped.append(len(own) - len(left))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(dropped, pa.int64())], ["key", "text", "n_lines", "n_dropped"])
    return run


def without_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 40,
                         least_documents: int = 5, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(<key>, <text>, n_lines, n_dropped)`` for every row, the text without the lines it shares with many documents.

    A line counts by its characters without white space at the ends and ASCII
    case.  One of at least `least_length` characters that is found in at
    least `least_documents` documents stays only in that with the largest
    key, there as often as it occurs.  A null or empty text is one empty
    line.  Rows with the same key are one document, rows without a key are
    one as well and come before all others.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice(source.select("text"), least_length, filter_bits))
    suspects = saved(source.mapInArrow(_suspects(least_length, filter_bits, shared), f"key {kind}, line binary"))
    confirmed = suspects.distinct().groupBy("line").agg(F.max("key").alias("last"), F.count(F.lit(1)).alias("documents")).where(
        F.col("documents") >= least_documents)
    dropped = suspects.join(confirmed, "line").where(~F.col("key").eqNullSafe(F.col("last"))).groupBy(
        F.col("key").alias("holder")).agg(F.collect_set("line").alias("dropped"))
    rows = source.join(dropped, F.col("key").eqNullSafe(F.col("holder")), "left").select("key", "text", "dropped")
    return rows.mapInArrow(_without(least_length), f"key {kind}, text string, n_lines long, n_dropped long").select(
        F.col("key").alias(key), F.col("text").alias(text), "n_lines", "n_dropped")
