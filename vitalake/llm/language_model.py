"""An interpolated modified Kneser-Ney bigram model of a corpus, and the probability it gives to whole texts.

Word and bigram counts are summed inside tasks, shuffled as sorted blocks
and merged into shards of bounded size.  The model is a set of sorted arrays
in the shared checkpoint folder: the hashes of all words, and for each shard
the bigrams as pairs of word numbers with their counts.  Workers map them
into memory, so a task holds only the parts that its texts touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.shared_files import mapped, new_folder, write
from vitalake.llm.words import chunked, hashed_words
from vitalake.session import saved

#: Hash of the token that ends every text and stands before the first word of the next.
END = np.uint64(0)
#: Bigrams of about so many tokens are merged in one task.
TOKENS_PER_SHARD = 4_000_000


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text between end tokens, and where the texts' first words are."""
    hashes, first = hashed_words(texts)
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(first)) + 1
    found = np.full(len(hashes) + len(texts) + 1, END)
    found[place] = np.maximum(hashes, np.uint64(1))
    return found, first + np.arange(len(texts) + 1) + 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in chunked(batch["text"].to_pylist()):
            words, count = np.unique(tokens(texts)[0][1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(count)], ["word", "count"])


def _vocabulary(folder: str):
    """Write the words of one range of hashes as a sorted piece."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        words = rows["word"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(words)
        files = write(folder, words=words[order], counts=rows["count"].to_numpy().astype(np.int64)[order])
        return pd.DataFrame([{"piece": rows["piece"].iloc[0], "size": len(words), **files}])
    return run


@dataclass
class Model:
    """The files of a model and its constants; `pieces` hold words by hash range, `shards` bigrams by first word."""
    folder: str
    pieces: list
    shards: list
    bounds: np.ndarray
    total: int
    discounts: tuple = ()
    continuation: list | None = None
    bigrams: int = 0

    @property
    def size(self) -> int:
        return sum(p["size"] for p in self.pieces)


class Words:
    """Numbers of words: their places in the order of all hashes."""

    def __init__(self, model: Model):
        self.first = np.cumsum([0, *(p["size"] for p in model.pieces)])
        self.words = [mapped(model.folder, p["words"], np.uint64) for p in model.pieces]
        self.counts = [mapped(model.folder, p["counts"], np.int64) for p in model.pieces]
        self.lows = np.array([w[0] for w in self.words], np.uint64)
        self.unknown = int(self.first[-1])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; unknown ones have the number after the last and count 0."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(distinct), self.unknown), np.zeros(len(distinct), np.int64)
        cut = np.append(np.searchsorted(distinct, self.lows), len(distinct))
        for k, own in enumerate(self.words):
            part = distinct[cut[k]:cut[k + 1]]
            at = np.minimum(np.searchsorted(own, part), len(own) - 1)
            same = np.asarray(own[at]) == part
            number[cut[k]:cut[k + 1]][same] = at[same] + self.first[k]
            count[cut[k]:cut[k + 1]][same] = self.counts[k][at[same]]
        return number[back], count[back]


def _bigrams(model: Model):
    """Blocks of sorted bigrams with counts, one for each shard that a chunk has bigrams of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(model)
        for batch in batches:
            for _, texts in chunked(batch["text"].to_pylist()):
                number = words.find(tokens(texts)[0])[0].astype(np.uint64)
                keys, counts = np.unique(number[:-1] << np.uint64(32) | number[1:], return_counts=True)
                cut = np.searchsorted(keys, np.append(model.bounds.astype(np.uint64) << np.uint64(32), np.uint64(2**64 - 1)))
                used = [k for k in range(len(cut) - 1) if cut[k + 1] > cut[k]]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(
                    pa.array([pa.compress(a[cut[k]:cut[k + 1]].tobytes(), "zstd", asbytes=True) for k in used], pa.binary())
                    for a in (keys, counts.astype(np.uint32))),
                    pa.array([int(cut[k + 1] - cut[k]) for k in used], pa.int64())], ["shard", "keys", "counts", "size"])
    return run


def _unpacked(blobs, sizes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(pa.decompress(b, n * width, "zstd", asbytes=True), kind) for b, n in zip(blobs, sizes, strict=True)])


def _merged(folder: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(_unpacked(rows["keys"], rows["size"], np.uint64), _unpacked(rows["counts"], rows["size"], np.uint32).astype(np.int64))
        followers, ways = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        first = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(2**64 - 1)))
        # Of each first word: its tokens, and its followers seen once, twice and more often.
        contexts = np.stack([keys[first] >> np.uint64(32), *(np.add.reduceat(n, first).astype(np.uint64) for n in (
            counts, counts == 1, counts == 2, counts > 2))])
        files = write(folder, keys=keys, bigram_counts=counts.astype(np.uint32), followers=followers.astype(np.uint32), ways=ways.astype(np.uint32),
                      contexts=contexts)
        return pd.DataFrame([{"shard": rows["shard"].iloc[0], "size": len(keys), **{f"n{c}": int((counts == c).sum()) for c in (1, 2, 3, 4)}, **files}])
    return run


def _followed(folder: str):
    """How many different words come before each word, from one shard."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"word": np.array(mapped(folder, r.followers, np.uint32), np.int64),
                                        "ways": np.array(mapped(folder, r.ways, np.uint32), np.int64)}) for r in rows.itertuples()])
    return run


def _continuations(folder: str, per_piece: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        piece = int(rows["piece"].iloc[0])
        ways = np.zeros(per_piece, np.uint32)
        ways[rows["word"].to_numpy().astype(np.int64) - piece * per_piece] = rows["ways"]
        return pd.DataFrame([{"piece": piece, **write(folder, ways=ways)}])
    return run


WORDS_PER_PIECE = 1 << 20


def kneser_ney(docs: DataFrame, text: str = "text") -> Model:
    """Count a corpus and write its model."""
    spark = docs.sparkSession
    folder = new_folder(spark, "language-model")
    source = docs.select(F.col(text).alias("text"))
    words = saved(source.mapInArrow(_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")))
    size, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    pieces = max(1, size // WORDS_PER_PIECE)
    by_hash = F.shiftright(F.shiftrightunsigned("word", 33) * pieces, 31)
    written = saved(words.withColumn("piece", by_hash).groupBy("piece").applyInPandas(
        _vocabulary(folder), "piece long, size long, words string, counts string"))
    shards = max(1, total // TOKENS_PER_SHARD)
    model = Model(folder, written.orderBy("piece").collect(), [], np.linspace(0, size, shards, endpoint=False).astype(np.int64), total)
    if not total:
        return model
    blocks = source.mapInArrow(_bigrams(model), "shard int, keys binary, counts binary, size long")
    merged = saved(blocks.groupBy("shard").applyInPandas(
        _merged(folder), "shard int, size long, n1 long, n2 long, n3 long, n4 long, keys string, bigram_counts string, followers string, ways string, contexts string"))
    model.shards = merged.orderBy("shard").collect()
    n1, n2, n3, n4 = (sum(s[f"n{c}"] for s in model.shards) for c in (1, 2, 3, 4))
    y = n1 / max(n1 + 2 * n2, 1)
    model.discounts = tuple(min(max(d, 0.1), c) for c, d in (
        (1, 1 - 2 * y * n2 / max(n1, 1)), (2, 2 - 3 * y * n3 / max(n2, 1)), (3, 3 - 4 * y * n4 / max(n3, 1))))
    model.bigrams = sum(s["size"] for s in model.shards)
    ways = merged.select("shard", "followers", "ways").groupBy("shard").applyInPandas(_followed(folder), "word long, ways long").groupBy(
        "word").agg(F.sum("ways").alias("ways")).withColumn("piece", F.floor(F.col("word") / WORDS_PER_PIECE))
    model.continuation = saved(ways.groupBy("piece").applyInPandas(
        _continuations(folder, WORDS_PER_PIECE), "piece long, ways string")).orderBy("piece").collect()
    return model


class Scorer:
    """Log probabilities of tokens after their predecessors, from the mapped arrays of a model."""

    def __init__(self, model: Model):
        self.model, self.words = model, Words(model)
        self.keys = [mapped(model.folder, s["keys"], np.uint64) for s in model.shards]
        self.counts = [mapped(model.folder, s["bigram_counts"], np.uint32) for s in model.shards]
        self.ways = {r["piece"]: mapped(model.folder, r["ways"], np.uint32) for r in model.continuation}
        self.lows = np.array([k[0] for k in self.keys], np.uint64)
        self.contexts = [mapped(model.folder, s["contexts"], np.uint64).reshape(5, -1) for s in model.shards]

    def _contexts(self, k: int, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Total count and discounted mass of each (sorted, distinct) first word in shard k."""
        words, *sums = self.contexts[k]
        at = np.minimum(np.searchsorted(words, context), len(words) - 1)
        total, *ways = (np.where(words[at] == context, s[at], 0) for s in sums)
        return total, sum(d * w for d, w in zip(self.model.discounts, ways, strict=True))

    def single(self, number: np.ndarray) -> np.ndarray:
        """Probability of words by how many different words they follow, interpolated with an equal share for every word and unknown ones."""
        ways = np.zeros(len(number))
        for piece, own in self.ways.items():
            here = number // WORDS_PER_PIECE == piece
            ways[here] = own[number[here] - piece * WORDS_PER_PIECE]
        ways[number == self.words.unknown] = 0
        discount, size = self.model.discounts[0], self.model.size
        return (np.maximum(ways - discount, 0) + discount * size / (size + 1)) / self.model.bigrams

    def __call__(self, number: np.ndarray) -> np.ndarray:
        """Log10 probability of every token but the first after the one before it."""
        pairs, back = np.unique(number[:-1].astype(np.uint64) << np.uint64(32) | number[1:].astype(np.uint64), return_inverse=True)
        found, total, mass = np.zeros(len(pairs)), np.zeros(len(pairs)), np.zeros(len(pairs))
        cut = np.append(np.searchsorted(pairs, self.lows >> np.uint64(32) << np.uint64(32)), len(pairs))
        for k, keys in enumerate(self.keys):
            part = slice(cut[k], cut[k + 1])
            own = pairs[part]
            if not len(own):
                continue
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found[part] = np.where(keys[at] == own, self.counts[k][at], 0)
            context, where = np.unique(own >> np.uint64(32), return_inverse=True)
            sums = self._contexts(k, context)
            total[part], mass[part] = sums[0][where], sums[1][where]
        less = np.array([0.0, *self.model.discounts])[np.minimum(found, 3).astype(np.int64)]
        known = total > 0
        single = self.single((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
        chance = np.where(known, (found - less + mass * single) / np.where(known, total, 1), single)
        return np.log10(chance)[back]


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model) if model.total else None
        for batch in batches:
            for at, texts in chunked(batch["text"].to_pylist()):
                hashes, first = tokens(texts)
                size = np.diff(first)
                if scorer:
                    number, count = scorer.words.find(hashes)
                    base = np.log10((count[1:] + 1) / (model.total + model.size + 1))
                    sums = [np.add.reduceat(x, first[:-1] - 1) for x in (count[1:] > 0, base, scorer(number))]
                else:
                    sums = [np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))]
                yield pa.RecordBatch.from_arrays([batch["key"].slice(at, len(texts)), pa.array(size), pa.array(sums[0].astype(np.int64)),
                                                  pa.array(sums[1]), pa.array(sums[2])], ["key", "n_tokens", "n_known", "base_score", "score"])
    return run


def text_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, n_tokens, n_known, base_score, score)`` for every row.

    ``score`` is the log10 probability of the whole text with its end token,
    ``base_score`` that by single word counts with one added to each.  Null
    and empty texts are an end token alone.  A model of an empty corpus gives
    every text 0.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(_scored(model), f"key {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key)
