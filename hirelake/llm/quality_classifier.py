"""A quality classifier of texts, trained on labelled documents: naive Bayes support vectors.

A text is the set of its n-grams: one and two words in a row, and up to three word shapes in a row
(which characters a word is made of, or that it repeats the word before it). Each n-gram counts for
the logarithm of how much more often texts of one class have it than those of the other. On texts
scaled that way a linear model with hinge loss is fitted by dual coordinate descent, and a logistic
curve turns its margins into probabilities.

The model learns from a sample of the labelled texts of bounded size, so that no other text moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.shingles import batched_bytes, hash_windows, hash_words
from hirelake.sources.tables import read_table

FEATURE_BITS = 18
TRAINING_DOCUMENTS = 10_000
"""Labelled texts that a model learns from at most, chosen by a hash of their doc_id."""
PENALTY = 1.0
"""Upper bound of each text's weight in the fit."""
EPOCHS = 30
GOOD_SCORE = 0.7


def _shape_classes() -> np.ndarray:
    """Small letters, capitals, digits and bytes of other letters stand for their kind, all others for themselves."""
    kinds = np.arange(256, dtype=np.uint8)
    for first, last, kind in (("a", "z", "a"), ("A", "Z", "b"), ("0", "9", "0")):
        kinds[ord(first) : ord(last) + 1] = ord(kind)
    kinds[128:] = ord("a")
    return kinds


_SHAPES = _shape_classes()
_REPEATED = np.uint64(1)


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the numbers of the n-grams it has, each once; a null or blank text has none."""
    drop = np.uint64(64 - FEATURE_BITS)
    for _, data, ends in batched_bytes(column):
        words, starts, _ = hash_words(data)
        kinds = _SHAPES[data]
        shapes, _, _ = hash_words(kinds[np.diff(kinds, prepend=np.uint8(0)) != 0])
        repeats = np.flatnonzero(words[1:] == words[:-1]) + 1
        shapes[repeats] = _REPEATED
        cuts = np.searchsorted(starts, ends)
        grams = [(words, 1), (hash_windows(words, 2), 2), *((hash_windows(shapes ^ np.uint64(3), n), n) for n in (1, 2, 3))]
        grams = [((hashes >> drop).astype(np.int32), n) for hashes, n in grams]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield np.unique(np.concatenate([hashes[a : max(a, b - n + 1)] for hashes, n in grams]))


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram, and the logistic curve over a text's margin."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(max(1, len(grams)))) + self.bias

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -500, 500))))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"quality": batch["quality"], "grams": pa.array(features(batch["text"]), pa.list_(pa.int32()))})


def fit_hinge(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the n-grams, by dual coordinate descent on the texts' scaled indicators."""
    weights, bias = np.zeros(len(ratios)), 0.0
    signs, duals = np.where(good, 1.0, -1.0), np.zeros(len(texts))
    rows = [ratios[grams] / np.sqrt(max(1, len(grams))) for grams in texts]
    norms = [float(row @ row) + 1 for row in rows]
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in order.permutation(len(texts)).tolist():
            grams, row, sign = texts[i], rows[i], signs[i]
            slack = sign * (weights[grams] @ row + bias) - 1
            dual = min(max(duals[i] - slack / norms[i], 0.0), PENALTY)
            step = (dual - duals[i]) * sign
            if step:
                weights[grams] += step * row
                bias += step
                duals[i] = dual
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights * ratios, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps; targets
    stay short of 0 and 1, so that well separated classes give a finite slope."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design = np.stack([margins, np.ones(len(margins))])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ design, -30, 30)))
        hessian = (design * (p * (1 - p))) @ design.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (target - p) - 1e-6 * curve)
        curve = curve + step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram, how much more often good texts have it than bad ones, as a logarithm."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for kind in (False, True):
        chosen = [grams for grams, is_good in zip(texts, good) if is_good == kind]
        if chosen:
            counts[int(kind)] += np.bincount(np.concatenate(chosen), minlength=1 << FEATURE_BITS)
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from `documents` (doc_id, text) and their `labels` (doc_id, quality: 1 for good, 0 for bad).

    Rows with another or no quality or doc_id teach nothing. Without any, every text scores one half."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS)
    chosen = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id").select("text", "quality")
    rows = chosen.mapInArrow(_describe, "quality int, grams array<int>").limit(TRAINING_DOCUMENTS).toArrow()
    texts, good = [x.values.to_numpy() for x in rows["grams"]], rows["quality"].to_numpy() == 1
    ratios = log_count_ratios(texts, good)
    # The curve needs margins of texts that the model was not fitted on.
    fold = np.arange(len(texts)) % 5 == 0
    weights, bias = fit_hinge([t for t, out in zip(texts, fold) if not out], good[~fold], ratios)
    trial = QualityModel(weights, bias, 1, 0)
    slope, offset = fit_curve(np.array([trial.margin(t) for t, out in zip(texts, fold) if out]), good[fold])
    weights, bias = fit_hinge(texts, good, ratios)
    return QualityModel(weights.astype(np.float32), bias, slope, offset)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """`documents` (doc_id, text) as (doc_id, score, predicted): how likely each text is good, and 1 from 0.7 up,
    else 0. Null, empty and blank texts get the score of a text without n-grams."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(grams) for grams in features(batch["text"])], np.float64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores), "predicted": pa.array((scores >= GOOD_SCORE).astype(np.int32))})

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(judge, "doc_id bigint, score double, predicted int")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all `documents` by a model that learns from three quarters of the labelled ones: (doc_id, held_out, score, predicted)."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return quality_scores(documents, train(documents, labels.where(~held_out))).select("doc_id", held_out.alias("held_out"), "score", "predicted")
