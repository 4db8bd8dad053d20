"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as the positives.

Anchors meet all vectors in blocks. A block passes on only what can matter: the best few rows of the
anchor's label and, once its positives are known, the best few other rows for each of them. These
scores are packed into keys of anchor, descending score and id, and one shuffle sorts them. Each
partition is then read as a stream: a positive opens a window of scores, and the negatives that
follow are given out to the open windows, so no anchor is ever held as a whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.session import default_parallelism, materialize

#: Components of the vectors and of the anchors in a block, and anchors of it that are scored at a time.
ROWS, ANCHORS, STRIP = 1 << 19, 1 << 21, 256
#: Longest vector, in units of the scale: products of two fit a long.
LONGEST = 3_037_000_499.0
#: Stands for "no such row" among the sort keys of a block.
NONE = np.iinfo(np.int64).min
KEY = struct.Struct(">QIQBQI")
HALF = 1 << 63


def pack_key(anchor: int, anchor_copy: int, score: int, is_negative: int, row_id: int, copy: int) -> bytes:
    """A key whose bytes sort by anchor, descending score, positives first, and id."""
    return KEY.pack(anchor + HALF, anchor_copy, HALF - score, is_negative, row_id + HALF, copy)


def unpack_key(key: bytes) -> tuple[tuple[int, int], int, int, int]:
    anchor, anchor_copy, score, is_negative, row_id, _ = KEY.unpack(key)
    return (anchor - HALF, anchor_copy), HALF - score, is_negative, row_id - HALF


class StripKeys:
    """Score and row of every pair of some anchors and all rows as one number, ``keys``.

    Rows must be sorted by id. The number is the score times the number of rows, plus a place that is
    larger for smaller ids, so that numbers sort like scores with ties to the smaller id. Where that
    does not fit a long, the rank of the score among all scores stands for it.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self.n, self.levels = len(right), None
        most = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        exact = most < 2**52  # else a double does not hold every score
        scores = (left @ right.T).astype(np.int64) if exact else left.astype(np.int64) @ right.T.astype(np.int64)
        if most * self.n >= 2**62:
            self.levels, ranks = np.unique(scores, return_inverse=True)
            scores = ranks.reshape(scores.shape)
        self.keys = scores * self.n + np.arange(self.n)[::-1]

    def read(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of the rows that keys stand for."""
        score, backwards = np.divmod(keys, self.n)
        return score if self.levels is None else self.levels[score], self.n - 1 - backwards

    def above(self, scores: np.ndarray) -> np.ndarray:
        """The smallest keys that scores above the given ones can have."""
        return (scores + 1 if self.levels is None else np.searchsorted(self.levels, scores, "right")) * self.n


def in_strips(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, StripKeys, np.ndarray]]:
    """For each strip of anchors: its start, the keys of all pairs, and whether the labels agree. An anchor does not meet itself."""
    left, right = (t["units"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (anchors, rows))
    column = lambda name, strip: anchors[name].to_numpy()[strip, None] == rows[name].to_numpy()
    for start in range(0, len(left), STRIP):
        strip = slice(start, start + STRIP)
        pairs = StripKeys(left[strip], right)
        pairs.keys[column("id", strip) & column("copy", strip)] = NONE
        yield start, pairs, column("label", strip)


def best_of_label(anchors: pa.Table, rows: pa.Table, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of anchors, scores and places of each anchor's best ``n`` rows of its own label in a block."""
    for start, pairs, same in in_strips(anchors, rows):
        pairs.keys[~same] = NONE
        best = np.partition(pairs.keys, max(pairs.n - n, 0), axis=1)[:, -n:]
        at, _ = np.nonzero(best != NONE)
        yield start + at, *pairs.read(best[best != NONE])


def best_below(anchors: pa.Table, rows: pa.Table, n: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best ``n`` rows of other labels in the window of each positive's score, for every anchor of a block."""
    positives = anchors["positives"].to_pylist()
    for start, pairs, same in in_strips(anchors, rows):
        pairs.keys[same] = NONE
        pairs.keys.sort(axis=1)
        for place, row in enumerate(pairs.keys, start):
            tops = np.array([p["score"] for p in positives[place]])
            least = np.array([-(-percent * p["score"] // 100) for p in positives[place]])
            ends = np.searchsorted(row, pairs.above(tops))  # behind the last key of that score
            found = row[np.unique((ends[:, None] - np.arange(1, n + 1)).clip(min=0))]
            score, at = pairs.read(found[found != NONE])
            fits = ((score[:, None] >= least) & (score[:, None] <= tops)).any(axis=1)
            yield np.full(fits.sum(), place), score[fits], at[fits]


def in_blocks(anchors: DataFrame, rows: DataFrame, search, n_blocks: int, n_anchor_blocks: int) -> DataFrame:
    """``anchor, anchor_copy, score, id, copy``: what ``search`` finds for each block of anchors in each block of rows.

    Only vectors with as many components meet.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "one", "two"]
    block = lambda n: F.pmod("part", F.lit(n)).cast("int")  # one type on both sides, or equal keys may not meet
    left = anchors.withColumn("one", block(n_anchor_blocks)).withColumn("two", every(n_blocks))
    right = rows.withColumn("two", block(n_blocks)).withColumn("one", every(n_anchor_blocks))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        b = b.sort_by([("id", "ascending"), ("copy", "ascending")])
        found = list(search(a, b)) if a.num_rows and b.num_rows else []
        anchor, score, row = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({
            "anchor": a["id"].take(anchor), "anchor_copy": a["copy"].take(anchor), "score": pa.array(score, pa.int64()),
            "id": b["id"].take(row), "copy": b["copy"].take(row),
        })

    left = left.toDF(*left.columns)  # names of its own: both sides come from one table
    schema = "anchor bigint, anchor_copy int, score bigint, id bigint, copy int"
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def give_out(records: Iterable[tuple[bytes, None]], n: int, percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Read sorted keys; yield ``anchor, positive, rank, negative, positive score, negative score``."""
    current, windows = None, []
    for key, _ in records:
        anchor, score, is_negative, row_id = unpack_key(key)
        if anchor != current:
            current, windows = anchor, []
        if not is_negative:
            windows.append([row_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < n and 100 * score >= percent * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor[0], window[0], window[2], row_id, window[1], score


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor`` holds.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``. The positives
    of an anchor are the ``positives`` other rows of its label with the highest scores, and the negatives
    of a positive the first ``negatives`` rows of other labels that score at most as high and at least
    ``percent`` percent of that; a positive with a score below 0 has none. Ties go to the smaller id.

    Rows with a NULL id, label or vector or a NULL or non-finite component take no part, nor do vectors
    longer than ``LONGEST / scale``, whose products may not fit a long. Several rows with one id count
    as so many rows. Vectors meet only those with as many components.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    raw = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("bigint").alias("label"), F.col(f"`{vector}`").alias("v"), scaled.alias("units"), is_anchor.alias("is_anchor"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("units", F.lit(0.0), lambda s, x: s + x * x))
    usable = raw.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).where(length <= LONGEST)
    copy = F.row_number().over(Window.partitionBy("id").orderBy("label", "units"))
    rows = materialize(usable.select("id", copy.alias("copy"), "label", "units", "is_anchor", F.size("units").alias("size"), F.abs(F.xxhash64("id")).alias("part")))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    blocks = [-(-(t.agg(F.sum("size")).first()[0] or 1) // most) for t, most in ((rows, ROWS), (anchors, ANCHORS))]

    best = in_blocks(anchors, rows, lambda a, b: best_of_label(a, b, positives), *blocks)
    ranked = best.withColumn("r", F.row_number().over(Window.partitionBy("anchor", "anchor_copy").orderBy(F.desc("score"), "id", "copy"))).where(F.col("r") <= positives)
    chosen = materialize(ranked.groupBy("anchor", "anchor_copy").agg(F.collect_list(F.struct("score", "id", "copy")).alias("positives")))
    searching = anchors.join(chosen.withColumnsRenamed({"anchor": "id", "anchor_copy": "copy"}), ["id", "copy"])
    near = in_blocks(searching, rows, lambda a, b: best_below(a, b, negatives, percent), *blocks)

    pairs = near.withColumn("is_negative", F.lit(1)).unionByName(
        chosen.select("anchor", "anchor_copy", F.inline("positives")).withColumn("is_negative", F.lit(0))
    )
    keyed = pairs.select("anchor", "anchor_copy", "score", "is_negative", "id", "copy").rdd.map(lambda r: (pack_key(*r), None))
    by_anchor = lambda key: crc32(key[:12])
    in_order = keyed.repartitionAndSortWithinPartitions(default_parallelism(vectors.sparkSession), by_anchor)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return in_order.mapPartitions(lambda records: give_out(records, negatives, percent)).toDF(schema)
