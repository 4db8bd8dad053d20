"""Near copies among all documents, by the Jaccard similarity of their sets of word runs.

The join is exact. Two similar sets must share one of their first few elements, their prefix, in
any order that is the same for all documents. The order here puts frequent runs last, so prefixes
hold rare ones, and few documents meet that are not alike:

1. Documents with equal sets become one, and documents with equal prefixes and sizes one group.
2. Groups that share a rare run of their prefixes are paired, filtered by size, and expanded. A
   short bitmap of each set bounds what two members can have in common; where that is enough for a
   link, their whole sets are compared.
3. A prefix holds frequent runs only where nearly all of a document is frequent, as in large
   families of near copies. Those are gathered by the frequent runs they share and compared tile
   by tile, which reports how they hang together but not each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.chunks import slices
from weir.llm.components import Groups, connected_components
from weir.llm.expressions import text_or_empty
from weir.llm.hashed_words import MIX, hash_words, mixed
from weir.session import materialize

#: A run in more documents than this counts as frequent; more, if over FREQUENT_MOST runs would.
FREQUENT, FREQUENT_MOST = 10, 1_000_000
#: Documents of a family that are compared with as many others at a time, and columns of the comparison.
TILE, COLUMNS = 512, 4096


def run_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed runs of ``words`` words of each text."""
    for part in slices(texts):
        yield from _run_sets(part, words)


def _run_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    flat, counts = hash_words(texts)
    runs = np.zeros(max(len(flat) - words + 1, 0), np.uint64)
    for k in range(words):
        runs = mixed(runs ^ flat[k : k + len(runs)])
    runs, start = runs.view(np.int64), 0
    for end in np.cumsum(counts).tolist():
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        elif end > start:  # fewer words than a run has: the whole text is one
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = mixed(whole ^ flat[k : k + 1])
            yield whole.view(np.int64)
        else:
            yield np.zeros(0, np.int64)
        start = end


def prefix_length(size: int, percent: int) -> int:
    """How many first elements two sets must share one of, if their similarity is ``percent`` or more."""
    return size + percent * size // -100 + 1 if size else 0


def parities(runs: np.ndarray) -> bytes:
    """For each of two to four times as many bits as a set has elements, whether an odd number of them falls on it."""
    bits = max(64, 1 << (2 * len(runs)).bit_length())
    return np.packbits(np.bincount(runs & (bits - 1), minlength=bits) & 1 == 1).tobytes()


def most_in_common(one: bytes, two: bytes, sizes: int) -> int:
    """An upper bound of the elements that two sets share, from their ``parities`` and the sum of their sizes.

    An element in only one of the sets flips one bit, so at least as many differ as there are flipped bits.
    """
    a, b = sorted((np.frombuffer(x, np.uint8) for x in (one, two)), key=len)
    # The longer bitmap folds to the length of the shorter, since its bits are further digits of the same hash.
    folded = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return (sizes - int(np.bitwise_count(a ^ folded).sum())) // 2


def _first_part(size: int, percent: int) -> int:
    """Elements of a set, in order of their hashes, among which its rare prefix lies unless most are frequent."""
    return 2 * prefix_length(size, percent) + 8


def _is_frequent(runs: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``runs`` are in the sorted array ``frequent``, and where."""
    place = np.searchsorted(frequent, runs)
    return np.append(frequent, frequent[-1:] if len(frequent) else 0)[place] == runs, place


def _count_above(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Runs counted more than FREQUENT times, at most half of FREQUENT_MOST, and their counts."""
    frequent = materialize(counted.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT))
    least = FREQUENT
    while frequent.where(F.col("n") > least).count() > FREQUENT_MOST // 2:
        least *= 2
    found = frequent.where(F.col("n") > least).toPandas().sort_values("run")
    return found["run"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def _frequent_runs(rows: DataFrame, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs that would put many documents together, at most ``FREQUENT_MOST``, and their counts.

    Only runs that can get into a prefix matter. Those are counted in the first part of every set
    and then, where too much of that part is frequent to hold the prefix, in the rest of the set.
    """
    def count(runs: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([*runs, np.zeros(0, np.int64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["run", "n"])

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield count([s[: _first_part(len(s), percent)] for s in run_sets(batch.column("text"), words)])

    texts, schema = rows.select("text"), "run bigint, n bigint"
    known, counts = _count_above(texts.mapInArrow(first, schema))
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = []
            for s in run_sets(batch.column("text"), words):
                part = _first_part(len(s), percent)
                if len(s) > part and (~_is_frequent(s[:part], shared.value)[0]).sum() < prefix_length(len(s), percent):
                    more.append(s[part:])
            yield count(more)

    more, their_counts = _count_above(texts.mapInArrow(rest, schema))
    runs, place = np.unique(np.concatenate([known, more]), return_inverse=True)
    return runs, np.bincount(place, np.concatenate([counts, their_counts]), len(runs)).astype(np.int64)


def _prefixes(rows: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``id, size, d1, d2`` (a digest of the set), its ``parities``, and its prefix as ``rare`` and ``common`` runs."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)  # at most FREQUENT_MOST runs

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = shared.value
        for batch in chain.from_iterable(map(slices, batches)):
            sizes, digests, bitmaps, rare, common = [], [], [], [], []
            for s in run_sets(batch.column("text"), words):
                length = prefix_length(len(s), percent)
                often, place = _is_frequent(s, runs)
                first = s[~often][:length]
                sizes.append(len(s))
                bitmaps.append(parities(s))
                u = s.view(np.uint64)
                digests.append((np.bitwise_xor.reduce(u * MIX ^ (u >> np.uint64(32))), (u * (u | np.uint64(1))).sum(dtype=np.uint64)))
                rare.append(first)
                # Frequent runs follow by rising count: those of a family of copies before what all the world quotes.
                common.append(s[often][np.argsort(counts[place[often]], kind="stable")[: length - len(first)]] if len(first) < length else s[:0])
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (rare, common)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(bitmaps, pa.binary()), *lists], ["id", "size", "d1", "d2", "parities", "rare", "common"])

    return rows.mapInArrow(run, "id bigint, size bigint, d1 bigint, d2 bigint, parities binary, rare array<bigint>, common array<bigint>")


def _rare_pairs(groups: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents whose groups share a rare run and whose sizes allow a link."""
    postings = groups.select("group", "size", F.explode("rare").alias("run"))
    one, two = postings.alias("x"), postings.alias("y")
    near = (F.col("x.size") * 100 >= F.col("y.size") * percent) & (F.col("y.size") * 100 >= F.col("x.size") * percent)
    paired = one.join(two, (F.col("x.run") == F.col("y.run")) & (F.col("x.group") < F.col("y.group")) & near)
    apart = paired.select(F.col("x.group").alias("one"), F.col("y.group").alias("two")).distinct()
    # The members of a group with a rare run are few, too, and are candidates among themselves.
    within = groups.where((F.size("rare") > 0) & (F.col("held") > 1)).select(F.col("group").alias("one"), F.col("group").alias("two"))
    left, right = (members.select(F.col("group").alias(g), F.col("id").alias(i)) for g, i in (("one", "a"), ("two", "b")))
    expanded = apart.unionByName(within).join(left, "one").join(right, "two")
    return expanded.where("one <> two or a < b").select("a", "b")


def _possible_pairs(pairs: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose bitmaps leave room for a link."""
    @F.arrow_udf("boolean")
    def possible(one: pa.Array, two: pa.Array, sizes: pa.Array) -> pa.Array:
        shared = [(most_in_common(x.as_py(), y.as_py(), n.as_py()), n.as_py()) for x, y, n in zip(one, two, sizes)]
        return pa.array([100 * common >= percent * (n - common) for common, n in shared], pa.bool_())

    one, two = (keyed.select(F.col("id").alias(i), F.col("size").alias(f"size_{i}"), F.col("parities").alias(f"parities_{i}")) for i in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").where(possible("parities_a", "parities_b", F.col("size_a") + F.col("size_b"))).select("a", "b")


def _families(groups: DataFrame, members: DataFrame) -> DataFrame:
    """``id, family`` of the documents whose prefixes hold frequent runs; those that share one are of a family."""
    postings = groups.select("group", F.explode("common").alias("run"))
    first = postings.groupBy("run").agg(F.min("group").alias("first"))
    tied = postings.join(first, "run").select(F.col("group").alias("a"), F.col("first").alias("b")).distinct()
    families = connected_components(tied).withColumnRenamed("node", "group")
    alone = groups.where((F.size("common") > 0) & (F.col("held") > 1)).select("group")
    known = alone.join(families, "group", "left").select("group", F.coalesce("component", "group").alias("family"))
    return members.join(families.select("group", F.col("component").alias("family")).unionByName(known).distinct(), "group").select("id", "family")


def _links_in_families(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links that tie together all similar members of each family, tile against tile."""
    tiles = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")).where("tiles > 0")
    dealt = families.join(tiles, "family").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least("tile", t).alias("one"), F.greatest("tile", t).alias("two")))
    members = dealt.join(sets, "id").select("family", F.explode(meets).alias("m"), "id", "set").select("family", "m.one", "m.two", "id", "set")

    def compare(table: pa.Table) -> pa.Table:
        held = table["set"].combine_chunks()
        sizes = held.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        _, column, n = np.unique(held.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row, several = np.repeat(np.arange(len(sizes)), sizes), n > 1
        kept = several[column]
        row, column = row[kept], (np.cumsum(several) - 1)[column[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        borders = np.searchsorted(column, np.arange(0, int(several.sum()) + COLUMNS, COLUMNS))
        for k, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            block = np.zeros((len(sizes), COLUMNS), np.float32)
            block[row[a:b], column[a:b] - k * COLUMNS] = 1
            common += block @ block.T
        similar = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
        groups = Groups(len(sizes))
        groups.join(*np.nonzero(np.triu(similar, 1)))
        ids = table["id"].to_numpy()
        tied = groups.parent != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[groups.parent[tied]]})

    return members.groupBy("family", "one", "two").applyInArrow(compare, "a bigint, b bigint")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of ``words`` words (A-Z in lower case), or all its words
    as one run if there are fewer. Documents link if their sets have ``percent`` % or more of their
    union in common; ``component_id`` is the smallest id that links lead to. Texts that are NULL or
    without words have an empty set and link with nothing. Repeated rows count once and get the same
    result. Rows with a NULL id have no component, and no others through them.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), text_or_empty(F.col(f"`{text}`")).alias("text"))
    table = materialize(_prefixes(rows, words, percent, _frequent_runs(rows, words, percent)))

    sets = table.where("size > 0 and id is not null")
    single = sets.groupBy("d1", "d2").agg(F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("size", "parities", "rare", "common")])
    keyed = materialize(single.withColumn("prefix", F.xxhash64("rare", F.size("rare"), "common")))
    grouped = keyed.groupBy("size", "prefix").agg(F.min("id").alias("group"), F.count(F.lit(1)).alias("held"), *[F.any_value(c).alias(c) for c in ("rare", "common")])
    groups = materialize(grouped)
    members = keyed.join(groups.select("size", "prefix", "group"), ["size", "prefix"]).select("id", "group")

    pairs = materialize(_possible_pairs(_rare_pairs(groups, members, percent), keyed, percent))
    families = materialize(_families(groups, members))
    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).unionByName(families.select("id")).distinct()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(run_sets(batch.column("text"), words)), pa.list_(pa.int64()))], ["id", "set"])

    whole = materialize(rows.join(wanted, "id").select("id", "text").mapInArrow(run, "id bigint, set array<bigint>"))
    common = F.size(F.array_intersect("x.set", "y.set"))
    verified = (
        pairs.join(whole.alias("x"), F.col("a") == F.col("x.id")).join(whole.alias("y"), F.col("b") == F.col("y.id"))
        .where(common * 100 >= (F.size("x.set") + F.size("y.set") - common) * percent).select("a", "b")
    )
    reached = connected_components(verified.unionByName(_links_in_families(whole, families, percent)))
    # Copies follow the document that stood for them; it has their smallest id.
    classes = keyed.join(reached, keyed["id"] == reached["node"], "left").select("d1", "d2", F.coalesce("component", "id").alias("component_id"))
    return table.join(classes, ["d1", "d2"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )
