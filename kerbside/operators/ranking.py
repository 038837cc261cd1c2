"""Ranking operators that sort only a bounded number of rows per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`; rows are pruned before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows overall, ranked in `place`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def rank_all(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a global 1-based row number as `place`, using a range-partitioned sort.

    A row's number is its position in its partition plus the sizes of all preceding partitions. Only
    those sizes, one row per partition, are processed in a single task and broadcast.
    """
    row_id = F.col("_address")
    partitioned = materialize(
        df.orderBy(*order_by).withColumn("_address", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright(row_id, _POSITION_BITS))
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
        )
    )
    row_number = F.col("_before") + row_id.bitwiseAND(2**_POSITION_BITS - 1) + 1
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias("place")
    )
