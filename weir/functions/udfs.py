"""User-defined functions: scalar SQL functions, pandas aggregates and table functions.

Every concrete function of the jobs has a native form; these are the ways users add their own.
A SQL-bodied function is inlined by the optimizer (no Python at run time). Pandas functions move
data in Arrow batches. A grouped pandas aggregate has no partial phase and meets all rows of a group
in one task; ``register_aggregate`` makes a user's own steps into an aggregate with two phases, and
``partial_aggregate`` does the same for aggregates put together from built-in ones.
"""

from __future__ import annotations

import inspect
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult


class Aggregate(Protocol):
    """The steps of a user's own aggregate. A state can be any value that can be pickled."""

    def start(self) -> Any:
        """The state of a group without rows."""

    def add(self, state: Any, *values: Any) -> Any:
        """The state after one more row, given the values of its last columns."""

    def merge(self, state: Any, other: Any) -> Any:
        """One state for the rows of both."""

    def finish(self, state: Any) -> Any:
        """The result of a group."""


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate, returns: str, most_groups: int = 100_000) -> None:
    """Make a user's aggregate callable from SQL, in two phases: ::

        SELECT area, top_name(state)
        FROM top_name_states(TABLE(SELECT area, city FROM visits))
        GROUP BY area

    ``<name>_states`` is a table function. Its last input columns, as many as ``add`` takes values, are
    added up by the columns before them, which it returns with a partial ``state``. Each task adds up
    its own rows, so of a group with very many rows only a few states for each task are shuffled. A
    task that holds ``most_groups`` states passes them on and starts anew.
    ``<name>`` merges the states and gives the result, of the SQL type ``returns``. NULL values reach
    ``add`` as None; rows with a NULL key form a group like any other.
    """
    n_values = len(inspect.signature(aggregate.add).parameters) - 1

    class States:
        def __init__(self) -> None:
            self.states: dict[tuple, Any] = {}

        @staticmethod
        def analyze(table: AnalyzeArgument) -> AnalyzeResult:
            keys = table.dataType.fields[:-n_values] if n_values else table.dataType.fields
            return AnalyzeResult(StructType(list(keys)).add("state", BinaryType()))

        def eval(self, row: Any) -> Iterator[tuple]:
            split = len(row) - n_values
            key = tuple(row[:split])
            state = self.states[key] if key in self.states else aggregate.start()
            self.states[key] = aggregate.add(state, *row[split:])
            if len(self.states) >= most_groups:
                yield from self.terminate()

        def terminate(self) -> Iterator[tuple]:
            states, self.states = self.states, {}
            for key, state in states.items():
                yield *key, pickle.dumps(state)

    def result(states: pa.Array) -> Any:
        return aggregate.finish(reduce(aggregate.merge, (pickle.loads(s.as_py()) for s in states)))

    result.__annotations__ = {"states": pa.Array, "return": object}
    spark.udtf.register(f"{name}_states", F.udtf(States))
    spark.udf.register(name, F.arrow_udf(result, returns))


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A temporary SQL function, usable from SQL and ``F.expr``; e.g. params ``"s STRING"``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_pad_function(spark: SparkSession, name: str = "pad_id", width: int = 8, pad: str = "0") -> None:
    """``pad_id(x)``: the pad prepended once per character short of ``width``; never truncates."""
    body = f"concat(repeat('{pad}', greatest(0, {width} - length(CAST(x AS STRING)))), CAST(x AS STRING))"
    register_sql_function(spark, name, "x BIGINT", "STRING", body)


def weighted_mean_udf() -> Callable:
    """A grouped-aggregate pandas function: ``sum(v * w) / sum(w)`` (NULL when the weights sum to 0)."""
    @F.pandas_udf("double")
    def weighted_mean(v: pd.Series, w: pd.Series) -> float:
        mask = v.notna() & w.notna()
        total = float(w[mask].sum())
        return float((v[mask] * w[mask]).sum()) / total if total else None

    return weighted_mean


def partial_aggregate(
    df: DataFrame, keys: Sequence[str], partial: Sequence[Column], merge: Sequence[Column], finish: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """A user aggregate in zero / reduce / merge / finish form: ``partial`` columns are computed
    per (key, partition) before the shuffle, ``merge`` combines them per key, ``finish`` maps the
    merged state to the result. This keeps a hot key's work spread over the map tasks.
    """
    pid = F.spark_partition_id().alias("__pid")
    staged = df.select(*keys, pid, *[c for c in df.columns if c not in keys])
    parts = staged.groupBy(*keys, "__pid").agg(*partial)
    return finish(parts.groupBy(*keys).agg(*merge))


def split_words_udtf():
    """A table function ``split_words(text)`` giving ``(word, length)`` per space-separated word,
    for use in ``LEFT JOIN LATERAL``; register with ``spark.udtf.register``."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, length: int")
    class SplitWords:
        def eval(self, text: str):
            # Same words as the built-in splitter: trailing spaces dropped, "" is one empty word.
            if text is None:
                return
            if text == "":
                yield "", 0
                return
            stripped = text.rstrip(" ")
            if not stripped:
                return
            for w in stripped.split(" "):
                yield w, len(w)

    return SplitWords
