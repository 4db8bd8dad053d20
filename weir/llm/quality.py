"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class (1 good, 0 poor) is a normal distribution over a few statistics of a text. Its
covariance is shrunk towards that of all labelled texts and towards a sphere, so that rare classes
and constant statistics do no harm. A text's score is the probability of class 1, from the
difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log words", "word length", "capitals", "digits", "marks", "symbols", "white space", "line length",
    "distinct words", "words ending in a mark", "distinct lines", "beyond ASCII",
)
_LETTER, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _WHITE, _BEYOND, _CONTROL = range(8)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _CONTROL, np.uint8)
    kinds[0x80:] = _BEYOND
    for b in range(0x21, 0x7F):
        c = chr(b)
        kinds[b] = _CAPITAL if c.isupper() else _LETTER if c.isalpha() else _DIGIT if c.isdigit() else _MARK if c in ".,;:'\"-()?" else _SYMBOL
    kinds[[0x20, *range(0x09, 0x0E)]] = _WHITE
    return kinds


_KINDS = _byte_classes()
_ENDINGS = frozenset("!$%&*#|@~^=<>+")


def statistics_of(text: str) -> list[float]:
    """The ``STATISTICS`` of a text. Shares are transformed by their square root, counts by the logarithm."""
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=8)
    words, lines = text.split(), [x for x in text.split("\n") if x]
    size, letters, n = max(len(raw), 1), max(kinds[_LETTER] + kinds[_CAPITAL], 1), max(len(words), 1)
    shares = np.sqrt([
        kinds[_CAPITAL] / letters, kinds[_DIGIT] / size, kinds[_MARK] / size, kinds[_SYMBOL] / size, kinds[_WHITE] / size,
        len(set(words)) / n, sum(w[-1] in _ENDINGS for w in words) / n, len(set(lines)) / max(len(lines), 1), kinds[_BEYOND] / size,
    ]).tolist()
    longs = [np.log1p(len(words)), np.log1p((size - kinds[_WHITE]) / n), np.log1p(len(raw) / max(len(lines), 1))]
    return [longs[0], longs[1], *shares[:5], longs[2], *shares[5:]]


def document_statistics(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, statistics`` (array of doubles) for every row; a NULL text counts as an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics_of(x or "") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], [id_col, "statistics"])

    source = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text}`"))
    return source.mapInArrow(run, source.select(F.col(f"`{id_col}`"), F.array().cast("array<double>").alias("statistics")).schema)


@dataclass(frozen=True)
class QualityModel:
    """Means, inverted Cholesky factors and log weights of the classes found in the labels."""

    classes: tuple[int, ...]
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row; 0.5 without labels, 0 or 1 if all labels were alike."""
        if len(self.classes) < 2:
            return np.full(len(statistics), float(self.classes[0]) if self.classes else 0.5)
        density = [o - 0.5 * np.square((statistics - m) @ f.T).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", label: str = "quality", pooled: float = 0.2, sphere: float = 0.01) -> QualityModel:
    """Learn from all rows of ``docs`` whose id has a label 0 or 1 in ``labels``.

    Only sums of the statistics and of their products reach the driver, a few hundred numbers per
    class. ``pooled`` and ``sphere`` are the weights of the common covariance and of a sphere in
    each class's covariance. Rows with NULL ids or other labels are left out.
    """
    size = len(STATISTICS)
    marked = document_statistics(docs, text, id_col).join(labels.select(id_col, F.col(label).cast("int").alias("class")), id_col).where(F.col("class").isin(0, 1))
    products = F.flatten(F.transform("with_one", lambda x: F.transform("with_one", lambda y: x * y)))
    sums = (
        marked.select("class", F.concat(F.array(F.lit(1.0)), "statistics").alias("with_one"))
        .select("class", F.posexplode(products).alias("at", "value"))
        .groupBy("class", "at").agg(F.sum("value").alias("value")).collect()
    )
    moments = {c: np.zeros((size + 1) ** 2) for c in {r["class"] for r in sums}}
    for r in sums:
        moments[r["class"]][r["at"]] = r["value"]
    classes = tuple(sorted(moments))
    tables = [moments[c].reshape(size + 1, size + 1) for c in classes]
    counts = np.array([t[0, 0] for t in tables])
    means = np.array([t[0, 1:] / t[0, 0] for t in tables]).reshape(-1, size)
    spreads = [t[1:, 1:] / n - np.outer(m, m) for t, n, m in zip(tables, counts, means)]
    common = sum(n * s for n, s in zip(counts, spreads)) / max(counts.sum(), 1)
    factors, offsets = [], []
    for n, spread in zip(counts, spreads):
        mixed = (1 - pooled) * spread + pooled * common
        mixed = (1 - sphere) * mixed + sphere * max(np.trace(mixed) / size, 1e-6) * np.eye(size)
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum())
    return QualityModel(classes, means, np.array(factors), np.array(offsets))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out`` (double, 0 to 1): the probability that the whole text is of good quality.

    NULL texts are scored as empty ones. Other columns pass through; an existing ``out`` is replaced.
    """
    kept = [c for c in docs.columns if c != out]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics_of(x or "") for x in batch.column(at).to_pylist()]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(values), pa.float64())], [*kept, out])

    return source.mapInArrow(run, source.withColumn(out, F.lit(None).cast("double")).schema)
