"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of its neighbours speak
for either, and a learnt transition ties neighbouring lines together. A
document's quality is the mean probability that its lines are good, weighted by
their length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ludica.llm.lines import read_lines
from ludica.llm.saved import saved
from ludica.llm.text_batches import text_chunks
from ludica.sources.tables import read_table

# Labelled documents that the model is fitted on at most, chosen by a hash of their ids, and their
# lines in all. Both bound the memory of the fit.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 500_000
TRAINING_STEPS = 150
LEARNING_RATE = 0.1
SHRINKAGE = 1e-3


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line with its neighbours', first line of each text, weight of every line)."""
    lines = read_lines(texts)
    words, characters = np.maximum(lines.words, 1), np.maximum(lines.counts["characters"], 1)
    own = np.stack([
        np.log1p(lines.words), lines.counts["characters"] / words / 10,
        *[lines.counts[name] / characters for name in ("letters", "digits", "symbols")],
        *[lines.counts[name] / words for name in ("bars", "cries", "stops", "repeated")],
        lines.counts["capitals"] / np.maximum(lines.counts["letters"], 1), lines.counts["finished"],
    ], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines.text_bounds[:-1]] = 0
    after[lines.text_bounds[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1), lines.text_bounds, lines.size + 1


def _sum_exp(pair: np.ndarray) -> np.ndarray:
    return np.logaddexp(pair[..., 0], pair[..., 1])


def forward_backward(scores: np.ndarray, bounds: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability that each line is good, expected count of each transition).

    ``scores`` are the lines' log-odds for good, ``ties`` the 2 x 2 transition
    scores. All texts advance together, line by line.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    emitted = np.stack([np.zeros_like(scores), scores], axis=1)
    ahead, behind = emitted.copy(), np.zeros_like(emitted)
    active = [int(np.searchsorted(-sizes, -step)) for step in range(longest)]
    for step in range(1, longest):
        at = first[:active[step]] + step
        ahead[at] += _sum_exp(ahead[at - 1][:, None, :] + ties.T)
    for step in range(longest - 1, 0, -1):
        at = first[:active[step]] + step
        behind[at - 1] = _sum_exp((emitted[at] + behind[at])[:, None, :] + ties)
    both = ahead + behind
    total = _sum_exp(both)
    inner = np.ones(len(scores), bool)
    inner[bounds[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = np.exp(ahead[at - 1][:, :, None] + ties + (emitted[at] + behind[at])[:, None, :] - total[at, None, None])
    return np.exp(both[:, 1] - total), pairs.sum(axis=0)


@dataclass
class LineField:
    """A fitted model; without labelled documents every line scores one half."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    ties: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.spread) @ self.weights[:-1] + self.weights[-1]

    def quality(self, texts: pa.Array) -> np.ndarray:
        features, bounds, weight = line_features(texts)
        good, _ = forward_backward(self.scores(features), bounds, self.ties)
        return np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit by gradient ascent on the likelihood that all lines of a text carry its label."""
    width = features.shape[1]
    field = LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    if not len(labels):
        return field
    field.centre, field.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    inputs = np.concatenate([(features - field.centre) / field.spread, np.ones((len(features), 1))], axis=1)
    lines = np.repeat(labels, np.diff(bounds))
    inner = np.diff(bounds) - 1
    kept = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()])
    # Long documents weigh by their lines in the gradient, so it is scaled by their number.
    values, first, second = np.zeros(width + 5), np.zeros(width + 5), np.zeros(width + 5)
    for step in range(1, TRAINING_STEPS + 1):
        good, moves = forward_backward(inputs @ values[:width + 1], bounds, values[width + 1:].reshape(2, 2))
        slope = np.concatenate([inputs.T @ (lines - good), (kept - moves).ravel()]) / len(labels) - SHRINKAGE * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values + (LEARNING_RATE * first / (1 - 0.9 ** step)
                           / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8))
    field.weights, field.ties = values[:width + 1], values[width + 1:].reshape(2, 2)
    return field


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit on at most ``most`` documents with a ``quality`` label that are not held out.

    Documents are taken in the order of a hash of their ids while their lines,
    repeated rows included, stay within ``TRAINING_LINES``. One that exceeds this
    by itself is left out and takes no room from the others.
    Rows that label one document twice count by their mean; missing labels don't count.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select(F.col("doc_id").alias("labelled"), "quality"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features, bounds, _ = line_features(chunk.column("text"))
            parts = [features[a:b].tobytes() if b - a <= TRAINING_LINES else None for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), chunk.column("quality"), pa.array(np.diff(bounds)), pa.array(parts, pa.binary())],
                names=["doc_id", "quality", "lines", "features"])
    # The chosen labels are bounded, so they fit every task's memory.
    known = saved(documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
                  .select(F.col("doc_id").cast("long"), "quality", "text")
                  .mapInArrow(read, "doc_id long, quality int, lines long, features binary"), "training-lines")
    lines_so_far = F.sum("lines").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    taken = (known.groupBy("doc_id").agg(F.sum("lines").alias("lines"))
             .where(F.col("lines") <= TRAINING_LINES).withColumn("so_far", lines_so_far)
             .where(F.col("so_far") <= TRAINING_LINES).select("doc_id"))
    rows = known.join(F.broadcast(taken), "doc_id").toPandas().sort_values(["doc_id", "features"])
    width = line_features(pa.array([""]))[0].shape[1]
    parts = [np.frombuffer(part, np.float32).reshape(-1, width) for part in rows["features"]]
    bounds = np.concatenate([[0], np.cumsum([len(part) for part in parts], dtype=np.int64)]).astype(np.int64)
    return fit(np.concatenate([np.zeros((0, width), np.float32), *parts]).astype(np.float64), bounds,
               rows["quality"].to_numpy(np.int64))


def score_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """Documents with a ``quality_score`` from 0 to 1; other columns unchanged.

    Whole texts are read. A null or empty text is one empty line.
    """
    names = [column for column in documents.columns if column != "quality_score"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(names).schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield chunk.append_column("quality_score", pa.array(field.quality(chunk.column("text"))))
    return documents.select(names).mapInArrow(score, f"{schema}, quality_score double")


def keep_good(documents: DataFrame, field: LineField, least: float = 0.5) -> DataFrame:
    """Documents that score ``least`` or more; all columns unchanged. An empty table stays empty."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield chunk.filter(pa.array(field.quality(chunk.column("text")) >= least))
    return documents.mapInArrow(keep, documents.schema)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept for testing."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    field = train(documents, read_table(spark, folder, "labels"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(field.quality(chunk.column("text")))],
                                             names=["doc_id", "score"])
    return (documents.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
