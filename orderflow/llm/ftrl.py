"""Follow-the-regularised-leader for sparse linear models, and the bounded sample
of labelled rows that the corpus classifiers learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Ftrl:
    """Weights of a linear model over hashed features, one column per output.

    Learning rates adapt per weight. The elastic-net penalty keeps weights without
    steady evidence at exactly zero.
    """

    def __init__(self, features: int, outputs: int, rate: float = 0.5, l1: float = 0.5, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros((features, outputs))
        self.n = np.zeros((features, outputs))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        kept = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -kept / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """One step; ``at`` has no index twice."""
        squared = gradient * gradient
        n = self.n[at]
        shift = (np.sqrt(n + squared) - np.sqrt(n)) / self.rate
        self.z[at] += gradient - shift * self.weights(at)
        self.n[at] = n + squared


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labels``, as evenly over the labels as they allow.

    Rows are chosen by a hash of their id, so a repeated run learns the same. The
    result is small enough to broadcast whatever the size of ``labels``.
    """
    labels = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {value: n for value, n in labels.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(rows / len(counts) / n)).otherwise(share)
    return labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) < share * (1 << 30))
