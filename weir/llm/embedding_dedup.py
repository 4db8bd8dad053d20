"""Near-duplicate vectors by cosine, found by comparing tiles of vectors in order of their principal components.

Vectors are scaled to length 1 and turned so that the leading components carry the most variance.
Tiles of vectors are compared component by component, leading ones first: what the remaining
components can still add is at most the product of their lengths, so nearly all pairs are given up
early. Tiles are cut along the first component, and tiles further apart there than a link allows
are never brought together. Vectors with different numbers of components have no cosine; each number
has its own axes and tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.components import Groups, connected_components
from weir.operators.ranking import sorted_positions
from weir.session import materialize

#: Vectors in a tile, and rows of it that are compared at a time.
TILE, STRIP = 4096, 512
#: Components that are added before pairs are given up.
STEP = 16
#: Allowance for rounding in the bounds; pairs this close to the limit are decided by the cosine of the vectors as they came.
SLACK = 1e-9


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components, orthonormal axes (columns) of such unit vectors in ``vectors.unit``, most variance first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch.column(0)).to_numpy()
            for size in np.unique(sizes).tolist():
                units = batch.column(0).filter(pa.array(sizes == size)).flatten().to_numpy().reshape(-1, size)
                totals[size] = totals.get(size, 0) + units.T @ units
        for size, total in totals.items():
            columns = [pa.array(np.full(size * size, size)), pa.array(np.arange(size * size)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["size", "at", "value"])

    # Each task sends its sums of products, ``size`` times ``size`` numbers, however many vectors it reads.
    products = vectors.select("unit").mapInArrow(run, "size bigint, at bigint, value double")
    sums: dict[int, np.ndarray] = {}
    for r in products.groupBy("size", "at").agg(F.sum("value").alias("value")).collect():
        sums.setdefault(r["size"], np.zeros(r["size"] ** 2))[r["at"]] = r["value"]
    return {size: np.linalg.eigh(total.reshape(size, size))[1][:, ::-1] for size, total in sums.items()}


def links_between(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of rows of ``left`` and ``right`` (unit vectors) whose cosine is ``least`` or hardly less, and the cosines."""
    size = left.shape[1]
    rest = lambda x, k: np.sqrt(np.square(x[:, k:]).sum(1))
    product = left[:, :STEP] @ right[:, :STEP].T
    i, j = np.nonzero(product + np.outer(rest(left, STEP), rest(right, STEP)) >= least - SLACK)
    so_far = product[i, j]
    for k in range(STEP, size, STEP):
        so_far = so_far + np.einsum("ij,ij->i", left[i, k : k + STEP], right[j, k : k + STEP])
        possible = so_far + rest(left, k + STEP)[i] * rest(right, k + STEP)[j] >= least - SLACK
        i, j, so_far = i[possible], j[possible], so_far[possible]
    return i, j, so_far


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row of that id. NULL and zero vectors and
    vectors with NULL or non-finite components link with nothing, others only with vectors that have
    as many components. Equal vectors are compared once and counted as often as they occur. Rows that
    share an id share a component. Rows with a NULL id link with nothing and have no component.
    """
    value = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), value.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("length", length).where("length > 0")
    hashed = [F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2")]
    keyed = usable.select("id", "v", "length", *hashed)
    # Equal vectors become one, with the number of its copies.
    single = materialize(
        keyed.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("v").alias("v"), F.any_value("length").alias("length"))
        .select("h1", "h2", "id", "copies", F.expr("transform(v, x -> x / length)").alias("unit"))
    )
    axes = principal_axes(single)
    leading = vectors.sparkSession.createDataFrame([(size, a[:, 0].tolist()) for size, a in axes.items()], "size int, axis array<double>")
    first = F.aggregate(F.zip_with("unit", "axis", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    led = single.withColumn("size", F.size("unit")).join(F.broadcast(leading), "size").withColumn("lead", first).drop("axis")
    placed = sorted_positions(led, ["size"], ["lead", "h1", "h2"])
    tiled = materialize(placed.withColumn("tile", F.floor((F.col("position") - 1) / TILE)))

    # A link is at most this far apart on any axis. A tile meets those after it that begin within reach.
    reach = math.sqrt(2 - 2 * least) + SLACK
    ends = tiled.groupBy("size", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    marks = ends.select("size", "tile", F.col("low").alias("at"), F.lit(1).alias("begins")).unionByName(
        ends.select("size", "tile", (F.col("high") + reach).alias("at"), F.lit(0).alias("begins"))
    )
    begun = F.sum("begins").over(Window.partitionBy("size").orderBy("at", F.desc("begins")).rowsBetween(Window.unboundedPreceding, 0))  # a row for each 2,048 vectors
    meets = marks.withColumn("last", begun - 1).where("begins = 0").select("size", F.col("tile").alias("one"), F.explode(F.sequence("tile", F.col("last").cast("bigint"))).alias("two"))
    sides = meets.withColumn("tile", F.col("one")).unionByName(meets.where("one <> two").withColumn("tile", F.col("two")))
    pairs = sides.join(tiled.select("size", "tile", "h1", "h2", "id", "copies", "unit"), ["size", "tile"])

    def compare(table: pa.Table) -> pa.Table:
        one, two, tile = (table[c].to_numpy() for c in ("one", "two", "tile"))
        size = table["size"][0].as_py()
        given = table["unit"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        units = given @ axes[size]
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        left, right = np.nonzero(tile == one)[0], np.nonzero(tile == two)[0]
        same = one[0] == two[0]
        counts, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        for start in range(0, len(left), STRIP):
            strip = left[start : start + STRIP]
            i, j, cosine = links_between(units[strip], units[right], least)
            i, j = strip[i], right[j]
            close = np.nonzero(cosine < least + SLACK)[0]
            linked = i != j
            linked[close] &= np.einsum("ij,ij->i", given[i[close]], given[j[close]]) >= least
            i, j = i[linked], j[linked]
            np.add.at(counts, i, copies[j])
            if not same:
                np.add.at(counts, j, copies[i])
            groups.join(i, j)
        linked = counts > 0
        columns = {"h1": table["h1"], "h2": table["h2"], "a": pa.array(ids), "b": pa.array(ids[groups.parent]), "links": pa.array(counts)}
        return pa.table(columns).filter(pa.array(linked))

    schema = "h1 bigint, h2 bigint, a bigint, b bigint, links bigint"
    found = materialize(pairs.groupBy("size", "one", "two").applyInArrow(compare, schema))
    direct = found.groupBy("h1", "h2").agg(F.sum("links").alias("links"))
    copies = keyed.join(single.select("h1", "h2", F.col("id").alias("first_id"), "copies"), ["h1", "h2"])
    reached = connected_components(found.select("a", "b").unionByName(copies.select(F.col("id").alias("a"), F.col("first_id").alias("b")).dropna()))
    linked = (
        copies.join(direct, ["h1", "h2"], "left")
        .select("id", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .distinct()
    )
    all_rows = rows.select("id", *hashed)
    return (
        all_rows.alias("r").join(linked.alias("l"), F.col("r.id").eqNullSafe(F.col("l.id")) & (F.col("r.h1") == F.col("l.h1")) & (F.col("r.h2") == F.col("l.h2")), "left")
        .join(reached.alias("c"), F.col("r.id") == F.col("c.node"), "left")
        .select(
            F.col("r.id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "r.id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(f"`{id_col}`"), F.lit(False)))
    )
