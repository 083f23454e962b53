"""Grading documents by ordinal cumulative-link regression.

Ratings are ordered grades.  One set of hashed-text weights gives a document a
position on a line, and ordered thresholds cut the line into grades:
P(grade <= k) = sigmoid(threshold_k - position).  The model is fitted on a
bounded sample of rated documents and then grades every document, giving its
expected grade and the probability of reaching the wanted grade.

Features are the words a text holds, each counted once, the shapes of its words
(capitals, digits, symbols) by the share of words that have them, and the share
of words that repeat the one before.  An L1
penalty leaves words met in few rated documents without weight, so a long text
is not judged by its rare words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rated documents that the model is fitted on.
SAMPLE_ROWS = 20_000
BUCKETS = 1 << 20
STEPS = 200
#: A word needs about this many rated documents speaking for it to get a weight.
EVIDENCE = 4.0
#: Chance of the wanted grade from which a document is kept.
LEAST_CHANCE = 0.7
#: Grades of the ratings in ``labels``: toxic, poor, good.
TOXIC, POOR, GOOD = 0, 1, 2

_SHARES = 5
#: Stands among the shapes for words that repeat the word before them.
_AGAIN = "again"
_CACHED_WORDS = 150_000
_LETTERS = re.compile(r"[^\W\d_]+")
_RUNS = re.compile(r"(.)\1+")


def _shape(word: str) -> str:
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
                    for c in word[:40])
    return _RUNS.sub(r"\1", kinds)


class _Words(dict):
    """word -> (feature ids of its letters, shape), computed once per worker."""

    def __missing__(self, word: str) -> tuple[tuple[int, ...], str]:
        if len(self) > _CACHED_WORDS:
            self.clear()
        found = (tuple(zlib.crc32(w.encode()) % BUCKETS for w in _LETTERS.findall(word.lower())),
                 _shape(word))
        self[word] = found
        return found


_words = _Words()


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature ids of a text; none for NULL or blank text."""
    words = (text or "").split()
    counts, total, ids = Counter(words), len(words), set()
    shapes = Counter({_AGAIN: sum(map(eq, words, islice(words, 1, None)))})
    for word, n in counts.items():
        own, shape = _words[word]
        ids.update(own)
        shapes[shape] += n
    for shape, n in (+shapes).items():
        # One feature for each halving of the share that the shape still reaches.
        for level in range(min(_SHARES, int(math.log2(total / n))), _SHARES):
            ids.add(zlib.crc32(f"{level} {shape}".encode()) % BUCKETS)
    return np.array(sorted(ids), dtype=np.int32)


@dataclass
class GradeModel:
    """Weights by feature id, and thresholds in ascending order.

    A model ``fitted`` on no document has no ground to reject any.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    fitted: bool = True

    def position(self, text: str | None) -> float:
        return float(self.weights[features(text)].sum())

    def above(self, positions: np.ndarray) -> np.ndarray:
        """P(grade > k) for every threshold k, a column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - positions[:, None], -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int) -> GradeModel:
    """Fit weights and thresholds to feature ids and grades 0 to ``levels - 1``.

    Proximal gradient steps, scaled for each weight by its past gradients.
    """
    n = max(1, len(rows))
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    ids = np.concatenate([*rows, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(len(rows)), sizes)
    # The penalty outweighs whatever rarer features could say.
    common = np.bincount(ids, minlength=BUCKETS) > EVIDENCE
    owner, ids = owner[common[ids]], (np.cumsum(common) - 1)[ids[common[ids]]]
    used = np.flatnonzero(common)
    shares = np.array([(np.sum(grades <= k) + 1) / (n + 2) for k in range(levels - 1)])
    cuts = np.maximum.accumulate(np.log(shares / (1 - shares)))
    weights, past, past_cuts = np.zeros(len(used)), np.full(len(used), 1e-12), 1e-12
    for _ in range(STEPS if len(rows) else 0):
        position = np.bincount(owner, weights[ids], minlength=len(rows))
        bounds = np.column_stack([np.full(len(rows), -60.0),
                                  cuts - position[:, None], np.full(len(rows), 60.0)])
        below = 1 / (1 + np.exp(-np.clip(bounds, -60, 60)))
        slope = below * (1 - below)
        each = np.arange(len(rows))
        chance = np.maximum(below[each, grades + 1] - below[each, grades], 1e-9)
        # Slopes of the negative log-likelihood.
        by_position = (slope[each, grades + 1] - slope[each, grades]) / chance / n
        by_cut = np.array([(np.where(grades == k + 1, slope[:, k + 1], 0)
                            - np.where(grades == k, slope[:, k + 1], 0)) @ (1 / chance)
                           for k in range(levels - 1)]) / n
        gradient = np.bincount(ids, by_position[owner], minlength=len(used))
        past += gradient ** 2
        rate = 0.3 / np.sqrt(past)
        moved = weights - rate * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * EVIDENCE / n, 0)
        past_cuts = past_cuts + by_cut ** 2
        cuts = np.maximum.accumulate(cuts - 0.3 * by_cut / np.sqrt(past_cuts))
    full = np.zeros(BUCKETS, dtype=np.float32)
    full[used] = weights
    return GradeModel(full, cuts, len(rows) > 0)


def rated(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from quality and toxic marks; rows with a NULL are not rated."""
    grade = (F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR)
             .when((F.col("quality") == 1) & (F.col("toxic") == 0), GOOD))
    return labels.select("doc_id", grade.alias("grade")).dropna()


def train(docs: DataFrame, ratings: DataFrame, levels: int = 3,
          rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on at most ``rows`` rated documents, drawn by a hash of their ids.

    Rows that repeat a doc_id count once for each grade, so that no more than
    the sample reaches the driver.
    """
    drawn = ratings.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [features(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()), batch["grade"]],
                                  names=["doc_id", "ids", "grade"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .mapInArrow(extract, "doc_id long, ids binary, grade int")
              .groupBy("doc_id", "grade").agg(F.min("ids").alias("ids")).toPandas()
              .sort_values(["doc_id", "grade"]))
    return fit([np.frombuffer(b, np.int32) for b in sample["ids"]],
               sample["grade"].to_numpy(np.int64), levels)


def grade(docs: DataFrame, model: GradeModel, wanted: int = GOOD,
          least: float = LEAST_CHANCE) -> DataFrame:
    """``docs`` with a struct ``graded``: expected_grade, tail_probability and kept.

    ``tail_probability`` is the chance of reaching grade ``wanted``; documents
    where it is at least ``least`` are kept.  NULL and blank texts have no
    features and get the grades of the average document.  A model fitted on no
    document keeps all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        above = shared.value.above(np.array([shared.value.position(t) for t in texts]))
        return pd.DataFrame({"expected_grade": above.sum(axis=1),
                             "tail_probability": above[:, wanted - 1]})

    kept = F.col("graded.tail_probability") >= least if model.fitted else F.lit(True)
    return (docs.withColumn("graded", graded("text"))
            .withColumn("graded", F.col("graded").withField("kept", kept)))


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, expected_grade, tail_probability, kept."""
    model = train(docs, rated(labels))
    return grade(docs.select("doc_id", "text"), model).select("doc_id", "graded.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model keeps; all columns unchanged."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    model = train(docs, rated(labels))
    return grade(docs.select("text", row), model).where("graded.kept").select("row.*")
