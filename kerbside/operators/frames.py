"""Helpers for combining and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import Span, as_utc


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def named_struct(**fields: Column) -> Column:
    """Build a struct whose field names, unlike aliases, are preserved alongside a generator."""
    return F.named_struct(
        *[arg for name, column in fields.items() for arg in (F.lit(name), column)]
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as a parsed document.

    Predicate pushdown inlines an ordinary derived column into the filter, re-evaluating the whole
    expression for each reference. The output of a single-row generator is never inlined.
    """
    return df.select("*", F.inline_outer(F.array(named_struct(**columns))))


def between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows with `ts` between `start` and `end` inclusive, pruning date partitions."""
    start, end = as_utc(start), as_utc(end)
    if "obs_date" in df.columns:
        df = df.filter(F.col("obs_date").between(start.date(), end.date()))
    return df.filter(F.col("ts").between(start, end))


def filter_trailing_window(df: DataFrame, as_of: datetime, span: Span) -> DataFrame:
    """Filter to the trailing window ending at `as_of`, inclusive of both bounds."""
    return between(df, span.start(as_of), as_of)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
