"""Document quality by a regularised quadratic discriminant over document statistics.

Each class of labelled documents gets a mean and a covariance of transformed statistics, shrunk
towards the pooled covariance and its diagonal. The score compares the two Gaussian log densities
at a document; the Cholesky factors of both covariances are computed once. Statistics, moments
and scores are computed by Spark over all rows; only class moments reach the driver.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm import labelled
from adpulse.llm.frames import settled

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(labelled)

#: Weight of the pooled covariance, and then of its diagonal, in each class covariance.
TO_POOLED, TO_DIAGONAL = 0.2, 0.1
KEEP_SCORE = 0.3

STATISTICS = (
    "mean_word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "marked_word_share",
    "word_echo_share",
    "top_word_share",
    "distinct_word_rate",
    "repeated_line_share",
    "repeated_pair_share",
    "compressed_share",
)

_SYMBOL = re.compile(r"[^\w\s.,;:'\"()?-]")
_MARKED = re.compile(r"[^\w\s]{2,}")


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text, all of bounded size, in the order of STATISTICS.

    Shares go through the arcsine of their square root, which evens out their variance. A text
    without words has zeros.
    """
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [0.0] * len(STATISTICS)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    pairs = len(set(zip(words, words[1:])))
    packed = zlib.compressobj(1)
    raw = text.encode("utf-8", "replace")
    squeezed = len(packed.compress(raw)) + len(packed.flush())
    shares = (
        sum(map(str.isupper, text)) / size,
        sum(map(str.isdigit, text)) / size,
        len(_SYMBOL.findall(text)) / size,
        len(_MARKED.findall(text)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        (max(counts.values()) - 1) / n,
        np.log1p(len(counts)) / np.log1p(n),
        1 - len(set(lines)) / len(lines),
        1 - pairs / (n - 1) if n > 1 else 0.0,
        # Short texts have little to gain from compression; the constant evens that out.
        squeezed / (len(raw) + 100),
    )
    return [float(np.log1p(size / n)), *np.arcsin(np.sqrt(np.clip(shares, 0, 1))).tolist()]


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [statistics(text.as_py() or "") for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.float64()))], ["row", "stats"])


def _moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of the statistics, by class, one number per row."""
    width = len(STATISTICS)
    total = np.zeros((2, 1 + width + width * width))
    for batch in batches:
        label, x = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, width)
        for c in (0, 1):
            own = x[label == c]
            total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
    at = np.arange(total.size, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "part"])


@dataclass
class Discriminant:
    """Two Gaussian classes with cached inverse Cholesky factors, and the scale of the score."""

    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def from_moments(cls, total: np.ndarray) -> Discriminant:
        width = len(STATISTICS)
        count = np.maximum(total[:, 0], 1)
        means = total[:, 1 : 1 + width] / count[:, None]
        spread = total[:, 1 + width :].reshape(2, width, width) / count[:, None, None]
        spread = spread - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(count / count.sum(), spread, 1)
        whiteners, log_dets = [], []
        for own in spread:
            own = (1 - TO_POOLED) * own + TO_POOLED * pooled
            own = (1 - TO_DIAGONAL) * own + TO_DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(width)
            factor = np.linalg.cholesky(own)
            whiteners.append(np.linalg.inv(factor))
            log_dets.append(2 * np.log(np.diag(factor)).sum())
        return cls(means, np.array(whiteners), np.array(log_dets))

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, on a scale that keeps far outliers apart."""
        far = [((x - m) @ w.T) ** 2 for m, w in zip(self.means, self.whiteners)]
        raw = (far[0].sum(axis=1) + self.log_dets[0] - far[1].sum(axis=1) - self.log_dets[1]) / 2
        return np.arcsinh(raw / 2)


def _differences(model: Discriminant):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.difference(x))], ["row", "difference"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with ``score``: the probability that a document is good.

    ``labels`` has (id_col, quality), 1 for good and 0 for bad; those of rows for which
    ``training``, a condition on ``id_col``, holds are learned from. Every row of ``docs`` gets a
    score from its whole text, null and empty texts included. Rows with a null id are scored but
    teach nothing; labels other than 0 and 1 are ignored. With no labelled row of one class every
    score is the share of good labels, or one half without any.
    """
    row = F.struct(*[c for c in docs.columns if c != text_col])
    shape = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    texts = docs.select(F.col(text_col).cast("string"), row.alias("row"))
    described = settled(texts.mapInArrow(_described, f"row {shape}, stats array<double>"))
    known = labels.where(training & F.col("quality").isin(0, 1)).groupBy(id_col).agg(F.max("quality").cast("int").alias("label"))
    taught = settled(described.withColumn(id_col, F.col(f"row.{id_col}")).join(known, id_col).select("label", "stats"))
    sums = taught.mapInArrow(_moments, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).toPandas()
    width = len(STATISTICS)
    total = np.zeros(2 * (1 + width + width * width))
    total[sums["at"]] = sums["part"]
    total = total.reshape(2, -1)
    good, every = total[1, 0], total[:, 0].sum()
    if not 0 < good < every:
        share = float(good / every) if every else 0.5
        return described.select("row.*", F.lit(share).alias("score"))
    model = Discriminant.from_moments(total)
    # The spread of the differences by class, in steps of a fiftieth, sets slope and offset.
    steps = taught.select(F.col("label").cast("long").alias("row"), "stats").mapInArrow(_differences(model), "row long, difference double")
    steps = steps.groupBy("row", F.round(F.col("difference") * 50).alias("step")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    beta = labelled.logistic(steps[["step"]].to_numpy() / 50, steps["row"].to_numpy(), steps["n"].to_numpy(), ridge=1e-3)
    scored = described.mapInArrow(_differences(model), f"row {shape}, difference double")
    z = F.col("difference") * float(beta[0]) + float(beta[1])
    return scored.select("row.*", ((F.tanh(z / 2) + 1) / 2).alias("score"))
