"""Document fingerprints by order MinHash.

A text is the sequence of its overlapping runs of ``WORDS`` words, each numbered by how often it
occurred before, so that repeats count. A hash deals the runs over ``BINS`` bins; the two runs of
smallest hash in each bin are put in text order and hashed as a pair. Two texts agree in a bin only
if they share these runs in the same order, so the share of agreeing bins falls with the edit
distance, and moving passages around lowers it, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.llm.expressions import text_or_empty, word_hashes

WORDS = 3
BIN_BITS = 6
#: A number holds a hash in its upper bits and a position in the text in its lower bits.
_PLACE_BITS = 27
_PLACE = (1 << _PLACE_BITS) - 1
#: Bits of a pair's hash that are kept for a bin.
_PAIR_BITS = 18


def _hash_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~_PLACE))


def _place_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(_PLACE))


def _bin_of(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BIN_BITS)


def _at(numbers: str, i: Column) -> Column:
    return F.coalesce(F.get(F.col(numbers), i), F.lit(0).cast("bigint"))


def _indexes(numbers: str) -> Column:
    """0, 1, ... for the elements of an array; none for an empty one."""
    return F.when(F.size(numbers) > 0, F.sequence(F.lit(0), F.size(numbers) - 1)).otherwise(F.array().cast("array<int>"))


def fingerprint_texts(docs: DataFrame, text: str = "text", out: str = "signature") -> DataFrame:
    """Add ``out`` (array of longs, one per bin in use): the fingerprint of the whole ``text``.

    Texts with the same words have the same fingerprint, whatever the white space. NULL and empty
    texts have an empty one; a text of fewer than ``WORDS`` words is one run. An existing column
    ``out`` is replaced; the others pass through.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != out]
    words = docs.select(*kept, word_hashes(text_or_empty(F.col(f"`{text}`"))).alias("__words"))
    run = lambda i: F.xxhash64(*[F.get(F.col("__words"), i + k) for k in range(WORDS)])
    runs = F.transform(
        F.when(F.size("__words") > 0, F.sequence(F.lit(0), F.greatest(F.size("__words") - WORDS, F.lit(0)))).otherwise(F.array().cast("array<int>")),
        lambda i: _hash_of(run(i)).bitwiseOR(i.cast("bigint")),
    )
    grouped = words.select(*kept, F.sort_array(runs).alias("__runs"))
    # Equal runs now stand together in text order; ``__first`` lists where each group begins.
    changes = lambda i: (i == 0) | (_hash_of(_at("__runs", i)) != _hash_of(_at("__runs", i - 1)))
    firsts = grouped.select(*kept, "__runs", F.filter(_indexes("__runs"), changes).alias("__first"))
    numbered = lambda i, occurrence: _hash_of(F.xxhash64(_hash_of(_at("__runs", i)), occurrence)).bitwiseOR(_place_of(_at("__runs", i)))
    begin = lambda g: F.coalesce(F.get(F.col("__first"), g), F.size("__runs"))
    repeated = F.filter(_indexes("__first"), lambda g: begin(g + 1) - begin(g) > 1)
    repeats = F.transform(repeated, lambda g: F.transform(F.sequence(begin(g) + 1, begin(g + 1) - 1), lambda i: numbered(i, i - begin(g))))
    ranked = firsts.select(*kept, F.sort_array(F.concat(F.transform("__first", lambda i: numbered(i, F.lit(0))), F.flatten(repeats))).alias("__ranked"))
    smallest = ranked.select(*kept, F.filter("__ranked", lambda x, i: (i < 2) | (_bin_of(_at("__ranked", i - 2)) != _bin_of(x))).alias("__chosen"))
    opens = F.filter(_indexes("__chosen"), lambda i: (i == 0) | (_bin_of(_at("__chosen", i - 1)) != _bin_of(_at("__chosen", i))))

    def pair(i: Column) -> Column:
        one, two = _at("__chosen", i), _at("__chosen", i + 1)
        alone = (i + 1 >= F.size("__chosen")) | (_bin_of(one) != _bin_of(two))
        in_order = F.when(_place_of(one) < _place_of(two), F.xxhash64(_hash_of(one), _hash_of(two))).otherwise(F.xxhash64(_hash_of(two), _hash_of(one)))
        hashed = F.when(alone, F.xxhash64(_hash_of(one))).otherwise(in_order)
        return F.shiftleft(_bin_of(one), _PAIR_BITS).bitwiseOR(hashed.bitwiseAND(F.lit((1 << _PAIR_BITS) - 1)))

    return smallest.select(*kept, F.transform(opens, pair).alias(out))


def likeness(one: Column, other: Column) -> Column:
    """Share (0 to 1) of the bins in use by either fingerprint in which both agree; 1 for two empty ones."""
    bins = lambda s: F.transform(s, lambda x: F.shiftrightunsigned(x, _PAIR_BITS))
    used = F.size(F.array_union(bins(one), bins(other)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / used)


def fingerprint_text(signature: Column) -> Column:
    """A fingerprint as text: six hexadecimal digits per bin in use."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")
