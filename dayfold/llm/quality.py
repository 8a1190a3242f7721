"""Text quality scores: kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel over a few statistics
of each text. Every partition sums its part of the normal equations, one small
system is solved, and isotonic regression turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dayfold.llm.labels import held_out, training_texts

FOURIER_FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
SCORE_BINS = 512
# Partitions that sum the normal equations; each sends one matrix to be added up.
FIT_PARTITIONS = 24
ACCEPTED_SCORE = 0.7

# Bytes are judged in windows of this length, so that a bad passage shows in a long text.
WINDOW = 256
_KINDS = ("upper", "lower", "digit", "space", "stop", "bar", "sign", "other")
_KIND = np.full(256, _KINDS.index("other"), np.uint8)
for _kind, _letters in (("upper", range(65, 91)), ("lower", range(97, 123)), ("digit", range(48, 58)),
                        ("space", (9, 10, 11, 12, 13, 32)), ("stop", b".,;:'\"()-?"), ("bar", b"|"),
                        ("sign", b"!#$%&*+/<=>@[\\]^_`{}~")):
    _KIND[list(_letters)] = _KINDS.index(_kind)


def statistics(text: str) -> list[float]:
    """Shares of kinds of characters (overall and in the most extreme window), repetition and lengths."""
    kinds = _KIND[np.frombuffer(text.encode(), np.uint8)]
    size = max(len(kinds), 1)
    window = np.arange(len(kinds)) // WINDOW
    windows = len(kinds) // WINDOW + 1
    counts = np.bincount(window * len(_KINDS) + kinds, minlength=windows * len(_KINDS)).reshape(windows, -1)
    whole = counts[:-1] if windows > 1 else counts
    shares = whole / np.maximum(whole.sum(1, keepdims=True), 1)
    words = text.split()
    n = max(len(words), 1)
    again = np.fromiter(map(eq, words, words[1:]), bool, max(len(words) - 1, 0))
    blocks = np.add.reduceat(again, np.arange(0, len(again), 32)) if len(again) else np.zeros(1)
    return [*counts.sum(0) / size, *shares.max(0), *shares.min(0)[:4], len(set(words)) / n,
            again.sum() / n, blocks.max() / 32, np.log1p(len(words)), min(size / n, 40.0)]


@dataclass
class QualityModel:
    """Fitted scaling, random features, ridge weights and calibration curve.

    ``fitted`` tells whether there were labelled rows to learn from.
    """

    center: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray
    fitted: bool = True

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.center) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases)
        return np.concatenate([waves, scaled / 8, np.ones((len(stats), 1))], axis=1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text."""
        if not texts:
            return np.empty(0)
        return np.interp(self.raw(np.array([statistics(t) for t in texts])), self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squared error."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, u, m), (b, v, n) = blocks.pop(-2), blocks.pop()
            blocks.append([(a * u + b * v) / (u + v), u + v, m + n])
    return np.concatenate([np.full(n, value) for value, _, n in blocks])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on rows of ``text`` and ``label`` (1 for good). Null texts count as empty.

    Without any labelled row every score is 0.5.
    """
    width = len(statistics(""))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(stats, pa.list_(pa.float64())), batch["label"]],
                                             names=["stats", "label"])

    rows = (labelled.select("text", F.col("label").cast("double")).mapInArrow(measured, "stats array<double>, label double")
            .repartition(FIT_PARTITIONS).checkpoint())
    moments = rows.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    center, spread = np.zeros(width), np.ones(width)
    for place, mean, deviation in moments:
        center[place], spread[place] = mean, max(deviation, 1e-3)
    rng = np.random.default_rng(seed)
    model = QualityModel(center, spread, rng.normal(size=(width, FOURIER_FEATURES)) / KERNEL_WIDTH,
                         rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(0), np.zeros(1), np.full(1, 0.5))
    if not moments:
        model.weights, model.fitted = np.zeros(FOURIER_FEATURES + width + 1), False
        return model
    size = FOURIER_FEATURES + width + 1

    def matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        stats = batch["stats"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        return model.features(stats), batch["label"].to_numpy(zero_copy_only=False)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x, y = matrix(batch)
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    system = sum(np.frombuffer(r["part"]).reshape(size, size + 1)
                 for r in rows.mapInArrow(summed, "part binary").toLocalIterator())
    ridge = RIDGE * np.trace(system[:, :-1]) / size * np.eye(size)
    model.weights = np.linalg.solve(system[:, :-1] + ridge, system[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = matrix(batch)
            place = np.clip((x @ model.weights + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(int)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(y)], names=["bin", "label"])

    bins = np.array([tuple(r) for r in rows.mapInArrow(binned, "bin long, label double").groupBy("bin").agg(
        F.avg("label"), F.count("*")).orderBy("bin").collect()], float)
    model.knots = (bins[:, 0] + 0.5) / SCORE_BINS * 2 - 0.5
    model.levels = isotonic(bins[:, 1], bins[:, 2])
    return model


# Texts that are held in Python at once while they are scored.
SCORED_ROWS = 1000


def add_scores(docs: DataFrame, model, name: str = "score") -> DataFrame:
    """Add ``model.score`` of every whole ``text`` to ``docs``, in one pass over them.

    A null text is scored as an empty one. A column called ``name`` is replaced.
    """
    docs = docs.drop(name)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SCORED_ROWS):
                part = batch.slice(start, SCORED_ROWS)
                scores = model.score([text or "" for text in part["text"].to_pylist()])
                yield part.append_column(name, pa.array(scores, pa.float64()))

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(name, DoubleType())]))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(training_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality"))
    return add_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
