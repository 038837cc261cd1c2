"""Select the row to keep from each group of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import materialize


def select_survivors(candidates_df: DataFrame, unique_df: DataFrame) -> DataFrame:
    """Union both inputs, adding `group_size`, `winner` (the group's highest rank) and `kept`.

    Both inputs must have `group` and `rank` columns. Rows in `unique_df` are known to have no
    duplicates and are not shuffled. Exactly one row per group is kept, even if rows are identical;
    null ranks sort lowest. Groups are aggregated map-side before the shuffle, and adaptive query
    execution handles join skew from large groups.
    """
    numbered_df = materialize(
        candidates_df.withColumn("ticket", F.monotonically_increasing_id())
    )
    groups_df = numbered_df.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("rank", "ticket")).alias("best"),
    )
    marked_df = numbered_df.join(materialize(groups_df).hint("merge"), "group").select(
        *candidates_df.columns,
        "group_size",
        F.col("best.rank").alias("winner"),
        (F.col("ticket") == F.col("best.ticket")).alias("kept"),
    )
    defaults = {
        "group_size": F.lit(1).cast("long"),
        "winner": F.col("rank"),
        "kept": F.lit(True),
    }
    return marked_df.unionByName(unique_df.withColumns(defaults))
