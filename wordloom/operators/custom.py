"""User code on columns, rows and groups, run as Arrow-batched Pandas functions.

Built-in functions are always preferred; these operators exist for logic a
user writes in Python. Each one hands Spark whole Arrow batches, never single
rows, and none of them gathers a group into one task:

* :func:`map_column`      - Series -> Series scalar function on a column.
* :func:`map_rows`        - DataFrame batches -> DataFrame batches.
* :func:`filter_rows`     - keep rows where a Series -> bool function holds.
* :func:`aggregate_groups`- a Series -> scalar aggregate per group with a
  function that merges two results.
* :func:`fold_by_key`     - a fold with a zero value, an add step and a merge
  step: partial states per partition, merged per key.

Worker functions are closures, so Spark pickles them by value and workers do
not need this package on their path for the user code itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column(
    df: DataFrame, column: str, func: Callable[[pd.Series], pd.Series], return_type: str
) -> Column:
    """Column of ``func`` applied to ``column`` in Arrow batches."""

    def scalar(values: pd.Series) -> pd.Series:
        return func(values)

    return F.pandas_udf(scalar, return_type)(F.col(column))


def filter_rows(df: DataFrame, column: str, predicate: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Rows of ``df`` whose ``column`` satisfies a vectorised boolean predicate."""

    def keep(values: pd.Series) -> pd.Series:
        return predicate(values).fillna(False).astype(bool)

    return df.where(F.pandas_udf(keep, "boolean")(F.col(column)))


def map_rows(
    df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Map every Arrow batch of rows through ``func`` into a table of ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield func(batch)

    return df.mapInPandas(run, schema)


def aggregate_groups(
    df: DataFrame,
    by: str,
    column: str,
    func: Callable[[pd.Series], float],
    merge: Callable[[float, float], float],
    result: str = "result",
) -> DataFrame:
    """A user aggregate per group: ``func`` on some of a group's values, ``merge`` on two results.

    ``merge`` must give what ``func`` would give on both sets of values
    together, in any order. Each partition reduces its own rows batch by batch
    and sends one number per group, whatever the size of a group.
    """

    def join(a: tuple, b: tuple) -> tuple:
        if a[0] is None or b[0] is None:
            return b if a[0] is None else a
        return (merge(a[0], b[0]),)

    def add(state: tuple, rows: pd.DataFrame) -> tuple:
        return join(state, (func(rows[column]),))

    return fold_by_key(df, by, [column], (None,), add, join, f"{result} double")


def fold_by_key(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    zero: tuple,
    add: Callable[[tuple, pd.DataFrame], tuple],
    merge: Callable[[tuple, tuple], tuple],
    state_schema: str,
) -> DataFrame:
    """``aggregateByKey`` on DataFrames: fold ``values`` per ``key``.

    ``add(state, rows)`` folds a pandas DataFrame of rows of one key into a
    state; ``merge(a, b)`` combines two states and must be associative and
    commutative with ``zero`` as identity. Each partition emits one partial
    state per key it holds; states are then merged per key, so a key's work is
    spread over all partitions that hold it. Result: ``key`` plus the state
    fields named in ``state_schema`` (a DDL string).
    """
    cols = [key, *values]
    state_fields = [f.strip().split()[0] for f in state_schema.split(",")]
    key_type = dict(df.dtypes)[key]
    out_schema = f"{key} {key_type}, {state_schema}"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for k, rows in batch.groupby(key, dropna=False, sort=False):
                k = None if pd.isna(k) else k
                states[k] = add(states.get(k, zero), rows)
        if states:
            yield pd.DataFrame(
                [(k, *s) for k, s in states.items()], columns=[key, *state_fields]
            )

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        state = zero
        for row in pdf[state_fields].itertuples(index=False, name=None):
            state = merge(state, tuple(None if pd.isna(v) else v for v in row))
        return pd.DataFrame([(pdf[key].iloc[0], *state)], columns=[key, *state_fields])

    partial = df.select(*cols).mapInPandas(partials, out_schema)
    return partial.groupBy(key).applyInPandas(merge_group, out_schema)
