"""Toxic passages of whole texts, found as maximum-scoring segments of token log-odds.

Each word is scored by the log-odds of its use in toxic against clean
labelled documents, with a Dirichlet prior in proportion to its use in both,
so that rare words score near zero.  Inflected forms share the start of a
word, which is scored as well; the higher score holds.  Words without
significant evidence pull a running total down a little.  One scan over a text finds every passage
that no extension or cut would improve.  The best one of a text of n words
is judged by extreme-value statistics: in clean text about ``K n exp(-L s)``
passages score s or more by chance.  A logistic curve over the logarithm of
that number turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitalake.llm.words import PUNCTUATION_BREAKS, chunked, hashed_words

#: Labelled documents that are learnt from at most, those first in a fixed random order.
LABELLED_ROWS = 200_000
#: Weight of the prior, as a share of the labelled documents.
PRIOR_SHARE = 0.1
#: Least log-odds of a toxic word, and how many standard errors it must be above zero.
LEAST_ODDS = 1.5
SIGNIFICANT = 3.0
STEM = 4
#: What a word without evidence takes from a passage.
DRIFT = 0.1


@dataclass
class Lexicon:
    """Significant words by sorted hash, their scores, and the constants of chance passages."""
    words: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    rate: float = 0.1
    offset: float = 0.0
    slope: float = 0.0

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many passages as good a clean text of this length has by chance."""
        return self.decay * best - np.log(self.rate * np.maximum(words, 1))

    def scored(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each word, 0 for those not in the lexicon."""
        if not len(self.words):
            return np.zeros(len(hashes))
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.scores[place], 0.0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each word, summed over a chunk."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        for at, texts in chunked(batch["text"].to_pylist()):
            hashes, first, stems = hashed_words(texts, PUNCTUATION_BREAKS, STEM)
            held = [np.unique(np.concatenate([hashes[a:b], stems[a:b]])) for a, b in zip(first[:-1], first[1:], strict=True)]
            words, place = np.unique(np.concatenate(held), return_inverse=True)
            bad = np.bincount(place, np.repeat(toxic[at:at + len(texts)], [len(h) for h in held]), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(words)) - bad)],
                                             ["word", "toxic", "clean"])


def passages(at: np.ndarray, scores: np.ndarray) -> list[tuple[float, int, int]]:
    """``(score, first, last)`` word of all maximal segments, given the places and scores of the words above zero.

    Every other word scores ``-DRIFT``.  Each candidate keeps the total ahead
    of it and at its end, and is joined to an earlier one that begins lower
    and ends lower; totals only ever rise within the list of candidates, so
    the scan is linear.
    """
    found: list[tuple[float, float, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist(), strict=True):
        low = total - DRIFT * (place - last - 1)
        high, first = low + score, place
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k -= 1
            if k < 0 or found[k][1] >= high:
                break
            low, first = found[k][0], found[k][2]
            del found[k:]
        found.append((low, high, first, place))
        total, last = high, place
    return [(high - low, first, end) for low, high, first, end in found]


def _scanned(texts: list[str | None], lexicon: Lexicon) -> Iterator[tuple[int, list[tuple[float, int, int]]]]:
    """Word count and passages of each text."""
    for _, part in chunked(texts):
        hashes, first, stems = hashed_words(part, PUNCTUATION_BREAKS, STEM)
        scores = np.maximum(lexicon.scored(hashes), lexicon.scored(stems))
        hits = np.flatnonzero(scores)
        bounds = np.searchsorted(hits, first)
        for i in range(len(part)):
            own = hits[bounds[i]:bounds[i + 1]]
            yield int(first[i + 1] - first[i]), passages(own - first[i], scores[own])


def _scored(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scanned(batch["text"].to_pylist(), lexicon))
            words = np.array([n for n, _ in found], np.int64)
            best = np.array([max((p[0] for p in own), default=0.0) for _, own in found])
            score = 1 / (1 + np.exp(-(lexicon.offset + lexicon.slope * lexicon.surprise(best, words))))
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(score), pa.array(best), pa.array(words),
                pa.array([[{"score": s, "first": a, "last": b} for s, a, b in own] for _, own in found],
                         pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int32()), ("last", pa.int32())])))],
                ["key", "score", "best", "n_words", "passages"])
    return run


def marked(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(key, score, best, n_words, passages)`` of ``(key, text)``; the key may be a whole row."""
    found = "score double, best double, n_words long, passages array<struct<score: double, first: int, last: int>>"
    schema = StructType([StructField("key", docs.schema["key"].dataType), *StructType.fromDDL(found)])
    return docs.select("key", "text").mapInArrow(_scored(lexicon), schema)


def learnt(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon from ``(key, text)`` and ``(key, toxic)``; words must differ significantly between the labels to enter."""
    sample = F.broadcast(labels.orderBy(F.xxhash64("key"), "key").limit(LABELLED_ROWS))
    train = docs.join(sample, "key")
    totals = train.groupBy("toxic").count().collect()
    documents = {r["toxic"]: r["count"] for r in totals}
    if not documents.get(1) or not documents.get(0):
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    counts = train.select("text", "toxic").mapInArrow(_counted, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = PRIOR_SHARE * sum(documents.values())
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    bad, good = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(bad / (documents[1] + weight + 1 - bad)) - F.log(good / (documents[0] + weight + 1 - good))
    found = counts.where("toxic > 0").select("word", odds.alias("odds"), F.sqrt(1 / bad + 1 / good).alias("error")).where(
        (F.col("odds") > LEAST_ODDS) & (F.col("odds") > SIGNIFICANT * F.col("error"))).toPandas()
    order = np.argsort(found["word"].to_numpy().astype(np.int64).view(np.uint64))
    lexicon = Lexicon(found["word"].to_numpy().astype(np.int64).view(np.uint64)[order], found["odds"].to_numpy()[order])
    seen = marked(train.select("key", "text"), lexicon).join(sample, "key").select("best", "n_words", "toxic").toPandas()
    # Maxima of clean texts fall off exponentially above the least score a word can have.
    clean = seen[seen["toxic"] == 0]
    excess = clean["best"][clean["best"] > 0] - LEAST_ODDS
    lexicon.decay = (len(excess) + 1) / (excess.sum() + 1)
    lexicon.rate = (len(excess) + 1) * np.exp(lexicon.decay * LEAST_ODDS) / max(clean["n_words"].sum(), 1)
    surprise = lexicon.surprise(seen["best"].to_numpy(), seen["n_words"].to_numpy())
    lexicon.offset, lexicon.slope = logistic_curve(surprise, seen["toxic"].to_numpy())
    return lexicon


def logistic_curve(x: np.ndarray, label: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Offset and slope of the most likely logistic curve, by Newton's method with a slight pull to zero."""
    table, found = np.stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(found @ table, -30, 30)))
        slope = table @ (label - p) - 0.01 * found
        found = found + np.clip(np.linalg.solve((table * p * (1 - p)) @ table.T + 0.01 * np.eye(2), slope), -1, 1)
    return float(found[0]), float(found[1])


def toxic_words(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Lexicon:
    """The lexicon of labelled documents.

    Labels without a key or value are left out; of repeated ones the highest
    counts.  Without labels of both kinds no word has a score.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).dropna().groupBy("key").agg(
        F.max("toxic").alias("toxic"))
    return learnt(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), known)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, score, best, n_words, passages)`` for every row.

    ``score`` is the probability that a text with such a best passage is
    toxic, ``passages`` all toxic passages with their first and last word.
    Null and empty texts have none and get a low score.
    """
    return marked(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), lexicon).withColumnRenamed("key", key)


def without_toxic(docs: DataFrame, lexicon: Lexicon, least_score: float, text: str = "text") -> DataFrame:
    """The rows whose texts score below `least_score`, with all their columns."""
    rows = marked(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("key"), F.col(text).alias("text")), lexicon)
    return rows.where(F.col("score") < least_score).select("key.*")
