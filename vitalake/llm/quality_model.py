"""A quality score for whole texts from gradient-boosted trees over document statistics.

The statistics are shares of byte classes, line and word counts.  The trees
are grown by Spark on histograms of the labelled rows, flattened into arrays
and walked by numpy for a whole batch of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.session import saved

TREES = 20
DEPTH = 4

FEATURES = ("log words", "mean word length", "distinct words", "lines per word", "distinct lines", "capitals", "small letters",
            "digits", "white space", "punctuation", "symbols", "bars", "other scripts", "final marks")


def _class(members: str) -> np.ndarray:
    return np.array([chr(i) in members for i in range(128)] + [False] * 128)


BYTE_CLASSES = np.stack([
    _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("abcdefghijklmnopqrstuvwxyz"), _class("0123456789"), _class(" \t\n\x0b\x0c\r"),
    _class(",;:'\"()-"), _class("#*$%&<>@^~=+_{}[]\\/"), _class("|"), np.arange(256) >= 128, _class(".!?")]).astype(float)


def statistics(text: str | None) -> list[float]:
    """The features of a text; those of an empty or null text are all 0."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = raw.split(b"\n")
    shares = BYTE_CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    return [float(np.log1p(len(words))), len(raw) / len(words), len(set(words)) / len(words), len(lines) / len(words),
            len(set(lines)) / len(lines), *shares.tolist()]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))],
                                         ["key", "features"])


class Forest:
    """Trees as arrays over all nodes: the feature and threshold of a split, its children, and a leaf's value."""

    def __init__(self, model: GBTClassificationModel):
        self.feature, self.threshold, self.children, self.value, self.roots = [], [], [], [], []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            self.roots.append(self._add(tree._java_obj.rootNode(), weight))
        self.feature, self.roots = np.array(self.feature), np.array(self.roots)
        self.threshold, self.value, self.children = np.array(self.threshold), np.array(self.value), np.array(self.children)

    def _add(self, node, weight: float) -> int:
        """A leaf leads to itself."""
        at = len(self.feature)
        inner = node.getClass().getSimpleName() == "InternalNode"
        self.feature.append(node.split().featureIndex() if inner else 0)
        self.threshold.append(node.split().threshold() if inner else 0.0)
        self.value.append(node.prediction() * weight)
        self.children.append([at, at])
        if inner:
            self.children[at] = [self._add(node.leftChild(), weight), self._add(node.rightChild(), weight)]
        return at

    def scores(self, features: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Probability of label 1 for each row."""
        at = np.tile(self.roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(depth):
            at = self.children[at, (features[rows, self.feature[at]] > self.threshold[at]).astype(int)]
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``(<key>, score)`` for every row: how likely its text has label 1, learnt from all rows of `labels`.

    Null and empty texts are scored as texts without words.  Rows of `labels`
    without a key or label or without a document are left out, repeated ones
    count as often as they occur.  Where only one label is given, or none,
    every score is the share of label 1, or 0.5.
    """
    kind = docs.schema[key].dataType.simpleString()
    described = saved(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _described, f"key {kind}, features array<double>"))
    train = saved(described.join(labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna(), "key").select(
        array_to_vector("features").alias("features"), "label").coalesce(8))
    share, kinds = train.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return described.select(F.col("key").alias(key), F.lit(0.5 if share is None else share).alias("score"))
    forest = Forest(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5).fit(train))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.stack(features)) if len(features) else [])

    return described.select(F.col("key").alias(key), score("features").alias("score"))
