"""A text quality classifier: kernel ridge regression by random Fourier features.

Each text becomes a few statistics. Cosines of random projections of these
approximate a Gaussian kernel, so that a linear fit finds curved boundaries.
Partitions add up their normal equations, whose size depends on the number of
features alone. Isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents, store
from martforge.sources.tables import table_path

FEATURES = 160
RIDGE = 1e-3  # for each training row
STEPS = 400  # intervals of the raw score for the calibration
SEED = 11
STATISTICS = ("words", "word_length", "capitals", "digits", "marks", "symbols", "stops", "beyond_ascii",
              "variety", "repeated_lines", "long_words", "runs")


def _bytes(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


CLASSES = np.array([
    _bytes(bytes(range(65, 91))), _bytes(b"0123456789"), _bytes(b"!?"), _bytes(b"#*$%&|<>{}[]\\^~@=+_"),
    _bytes(b".,;:"), np.arange(256) > 127]).T.astype(float)


def statistics(text: bytes) -> list[float]:
    """The traits named in STATISTICS of a UTF-8 text; an empty one has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, letters = len(words), sum(map(len, words))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES / letters
    lines = text.split(b"\n")
    return [np.log(n), np.log(letters / n), *np.sqrt(shares), np.log(len(set(words)) / n ** 0.5),
            1 - len(set(lines)) / len(lines), sum(len(w) > 20 for w in words) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n]


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and a column for each statistic. NULL text counts as empty."""
    rows = ids_and_texts(docs, id_col, text_col)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([statistics(bytes(t)) for t in batch["text"]]).reshape(-1, len(STATISTICS))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(found, columns=STATISTICS, index=batch.index)], axis=1)

    columns = ", ".join(f"{s} double" for s in STATISTICS)
    return rows.withColumn("text", F.col("text").cast("binary")).mapInPandas(
        measured, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")


def _isotonic(rate: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``rate``: neighbours that fall are pooled."""
    pools: list[list[float]] = []  # mean, weight, length
    for r, w in zip(rate, weight):
        pools.append([r, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(p[2], p[0]) for p in pools])


class QualityModel:
    """Fits on described rows with a column ``label`` (0 or 1) and scores described rows.

    Without training rows every score is one half.
    """

    def fit(self, rows: DataFrame) -> QualityModel:
        facts = rows.agg(F.count("*"), *(f(s) for s in STATISTICS for f in (F.mean, F.stddev_pop))).first()
        self.known = facts[0] > 0
        if not self.known:
            return self
        self.mean, self.spread = np.array(facts[1::2]), np.array(facts[2::2]) + 1e-6
        random = np.random.default_rng(SEED)
        self.directions = random.normal(0, len(STATISTICS) ** -0.5, (len(STATISTICS), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

        def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((FEATURES + 1, FEATURES + 2))
            for batch in batches:
                z = self._features(batch)
                total += z.T @ np.column_stack([z, batch["label"]])
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

        total = np.zeros((FEATURES + 1, FEATURES + 2))
        summed = rows.mapInPandas(equations, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v"))
        for i, j, v in summed.collect():  # as many rows as the equations have terms
            total[i, j] = v
        self.weights = np.linalg.solve(total[:, :-1] + RIDGE * facts[0] * np.eye(FEATURES + 1), total[:, -1])

        def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"step": self._step(batch), "label": batch["label"].astype(float)})

        steps = rows.mapInPandas(binned, "step long, label double").groupBy("step").agg(F.mean("label"), F.count("*"))
        steps = np.array(sorted(map(tuple, steps.collect())))
        self.steps, self.rates = steps[:, 0], _isotonic(steps[:, 1], steps[:, 2])
        return self

    def _features(self, rows: pd.DataFrame) -> np.ndarray:
        x = np.clip((rows[list(STATISTICS)].to_numpy() - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(x @ self.directions + self.phases) * (2 / FEATURES) ** 0.5, np.ones(len(x))])

    def _step(self, rows: pd.DataFrame) -> np.ndarray:
        return (np.clip(self._features(rows) @ self.weights, -0.5, 1.5) * STEPS).round().astype("int64")

    def score(self, rows: DataFrame) -> DataFrame:
        """doc_id and score, the calibrated probability of label 1."""

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                score = np.interp(self._step(batch), self.steps, self.rates) if self.known else 0.5
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

        return rows.mapInPandas(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """A third of all ids, by checksum: their labels serve for testing only."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the probability that readers would call it good."""
    rows = store(describe(read_documents(spark, root)), "statistics")
    labels = spark.read.parquet(table_path(root, "labels")).filter("quality is not null").select(
        "doc_id", F.col("quality").alias("label"))
    model = QualityModel().fit(store(rows.join(labels.filter(~held_out()), "doc_id"), "training"))
    return model.score(rows).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))
