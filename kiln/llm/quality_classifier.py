"""A quality classifier on statistics of documents.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
of each text. Every partition sums its share of the normal equations, so that
all labelled documents take part and only one small matrix reaches the driver,
which solves for ridge weights. Isotonic regression then turns the ridge scores
into probabilities.

A null text counts as empty and is scored like any other. Where labels are
missing or all alike, every score is their mean, or a half without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import code_points, map_rows, sums_between, texts_of
from kiln.llm.language_id import in_fold
from kiln.session import shared_root
from kiln.sources.tables import read_table

#: Classes of signs whose shares are statistics; every other sign is a letter or rare.
SIGN_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:", "!?", "#*$%&|<>", "\"'()[]{}/\\_-=+@"]
N_STATISTICS = len(SIGN_CLASSES) + 5
WAVES = 128
RIDGE = 1e-3
BINS = 1000


def statistics(texts: list[str]) -> np.ndarray:
    """One row of statistics per text: shares of sign classes, lengths and repetitions."""
    flat, bounds = code_points(texts)
    classes = np.full(256, len(SIGN_CLASSES), np.uint8)
    for number, signs in enumerate(SIGN_CLASSES):
        classes[list(signs.encode())] = number
    found = classes[np.minimum(flat, 255)]
    length = np.diff(bounds)
    shares = [sums_between(found == number, bounds) / np.maximum(length, 1) for number in range(len(SIGN_CLASSES))]
    rest = []
    for text in texts:
        words, lines = text.split(), text.split("\n")
        n = max(len(words), 1)
        rest.append((np.log1p(len(words)), np.log1p(len(text) / n), len(set(words)) / n,
                     sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines)))
    return np.column_stack([*shares, np.array(rest).reshape(len(texts), 5)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array ``x`` of a text's statistics."""
    def measured(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(list(statistics(texts_of(batch))), pa.list_(pa.float64()))],
            names=["doc_id", "x"])

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), "text"), measured, "doc_id bigint, x array<double>")


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), N_STATISTICS)


def waves(x: np.ndarray, mean: np.ndarray, spread: np.ndarray, seed: int = 5) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.default_rng(seed)
    directions = random.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, WAVES))
    phases = random.uniform(0, 2 * np.pi, WAVES)
    standard = np.clip((x - mean) / spread, -8, 8)
    return np.column_stack([np.cos(standard @ directions + phases) * np.sqrt(2 / WAVES), np.ones(len(x))])


def normal_equations(labelled: DataFrame, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Sums of z zᵀ and z y over all labelled rows, as one matrix."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            z = waves(rows_of(batch.column("x")), mean, spread)
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel(), pa.float64())], names=["place", "part"])

    parts = labelled.mapInArrow(summed, "place int, part double").groupBy("place").agg(F.sum("part").alias("part"))
    found = parts.toArrow()
    total = np.zeros((WAVES + 1) * (WAVES + 2))
    total[found["place"].to_numpy()] = found["part"].to_numpy()
    return total.reshape(WAVES + 1, WAVES + 2)


def isotonic(positive: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising sequence of means nearest to positive / count, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for hits, n in zip(positive, count, strict=True):
        pools.append([hits, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([hits / n for hits, n, _ in pools], [int(size) for *_, size in pools])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return waves(x, self.mean, self.spread) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.ridge(x), self.raw, self.calibrated), 0, 1)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``x`` (statistics) and ``y`` (0 or 1)."""
    columns = [F.get("x", F.lit(i)) for i in range(N_STATISTICS)]
    moments = labelled.agg(F.count(F.lit(1)), F.avg("y"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not moments[0] or moments[1] in (0, 1):
        level = 0.5 if not moments[0] else float(moments[1])
        flat = np.zeros(N_STATISTICS)
        return QualityModel(flat, flat + 1, np.zeros(WAVES + 1), np.zeros(1), np.array([level]))
    mean, spread = np.array(moments[2:], float).reshape(2, N_STATISTICS)
    spread = np.where(spread > 1e-9, spread, 1)
    sums = normal_equations(labelled, mean, spread)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * moments[0] / WAVES * np.eye(WAVES + 1), sums[:, -1])
    model = QualityModel(mean, spread, weights, np.zeros(1), np.zeros(1))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.clip(model.ridge(rows_of(batch.column("x"))) * BINS, -BINS, 2 * BINS).round().astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("y")], names=["place", "y"])

    bins = (labelled.mapInArrow(binned, "place int, y double").groupBy("place")
            .agg(F.sum("y").alias("hits"), F.count(F.lit(1)).alias("n")).toArrow().sort_by("place"))
    model.raw = bins["place"].to_numpy() / BINS
    model.calibrated = isotonic(bins["hits"].to_numpy(), bins["n"].to_numpy())
    return model


def score_documents(measured: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the probability that a document is good, from its statistics."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(rows_of(batch.column("x"))))], names=["doc_id", "score"])
    return measured.mapInArrow(scored, "doc_id bigint, score double")


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learnt without one of five parts of the labels."""
    shared_root(spark)
    measured = document_statistics(read_table(spark, root, "documents")).checkpoint()
    labels = (read_table(spark, root, "labels").where("quality is not null and doc_id is not null")
              .where(~in_fold(5, 0)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("y")))
    model = fit(measured.join(labels, "doc_id").select("x", "y"))
    return (score_documents(measured, model)
            .select("doc_id", in_fold(5, 0).alias("held_out"), "score",
                    F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted")))
