"""Skew-tolerant window operations over each entity's history, with hot keys split across tasks.

A window partitioned only by entity sends all rows of a hot key to one task. `Timeline` splits such
a key into slices at each midnight and at sampled rows, evaluates its windows per slice, and carries
values across slice boundaries through a table with one row per slice. Sampling only determines the
split points: every row is processed, and the results do not depend on where the splits fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.clock import shift, utc_date
from kerbside.operators.latest import recency_key
from kerbside.session import broadcast_if_small, materialize_with_metric

SLICE_ROWS_SETTING = "spark.kerbside.timeline.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# A slice id combines the day number, offset to stay positive, with the slice's index in that day.
_DAYS_BEFORE_EPOCH = 2**27
_SLICES_PER_DAY = 2**32


class Timeline:
    """Window operations partitioned by `key` and ordered by `ts`, then the unique `seq`.

    Split points are sampled from the DataFrame passed to the constructor. Methods accept that
    DataFrame or any derived from it, provided it has non-null `key`, `ts` and `seq` columns.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        rows_per_slice = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        sampled = df.select(key, "ts", "seq").sample(1 / rows_per_slice, seed=0)
        split_points = sampled.groupBy(key, utc_date("ts").alias("_day")).agg(
            F.sort_array(F.collect_list(F.struct("ts", "seq"))).alias("_cuts")
        )
        # An entity sampled only once is too small to need splitting.
        split_points = split_points.withColumn(
            "_drawn", F.sum(F.size("_cuts")).over(Window.partitionBy(key))
        )
        split_points = split_points.filter(F.col("_drawn") > 1).drop("_drawn")
        split_points, self._most_cuts = materialize_with_metric(
            split_points, F.max(F.size("_cuts"))
        )
        if self.is_cut:
            self._cuts = broadcast_if_small(split_points)
            self._entities = broadcast_if_small(
                split_points.select(key, F.lit(True).alias("_is_cut")).distinct()
            )

    @property
    def is_cut(self) -> bool:
        """Whether any entity is large enough to be split."""
        return bool(self._most_cuts)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous_<column>`: the entity's last non-null value before each row."""
        return self._with_neighbour(df, columns, "previous", F.asc, F.max_by)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `next_<column>`: the entity's first non-null value after each row."""
        return self._with_neighbour(df, columns, "next", F.desc, F.min_by)

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`: the 1-based row number within each entity."""
        return self.with_running_total(df, output_col, F.lit(1))

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: Column | str
    ) -> DataFrame:
        """Add `output_col`: the entity's running total of `amount`, including the current row."""
        df = self._sliced(df)
        running_window = self._within().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = df.withColumn(output_col, F.sum(amount).over(running_window))
        if not self.is_cut:
            return running_totals
        slice_totals = self._slices(df).agg(F.sum(amount).alias("_before"))
        offsets = slice_totals.withColumn(
            "_before", F.sum("_before").over(_preceding_rows_window(self._across()))
        )
        adjusted_total = F.col(output_col) + F.coalesce("_before", F.lit(0))
        return (
            self._attach(running_totals, offsets)
            .withColumn(output_col, adjusted_total)
            .drop("_before")
        )

    def runs(
        self,
        df: DataFrame,
        state_columns: Sequence[str],
        max_gap: timedelta | None = None,
    ) -> DataFrame:
        """Collapse consecutive rows with equal state and no gap above `max_gap` into one run.

        Each run has the key, the `state_columns`, its first row's `ts` and `seq`, its last row's
        timestamp as `ended_at`, and its row count as `observations`.
        """
        partial_runs = self._sliced(df).withColumns(
            {"ended_at": F.col("ts"), "observations": F.lit(1)}
        )
        runs = _merge_runs(partial_runs, [self.key, "_slice"], state_columns, max_gap)
        if not self.is_cut:
            return runs.drop("_run")
        # Only the first and last run of a slice can cross a slice boundary. These are merged in
        # one group per entity; interior runs stay in their slice and remain separate.
        window = Window.partitionBy(self.key, "_slice").orderBy("_run")
        is_first = F.col("_run") == 1
        is_last = F.lead("_run").over(window).isNull()
        runs = runs.withColumn(
            "_slice", F.when(is_first | is_last, 0).otherwise(F.col("_slice"))
        )
        return _merge_runs(
            runs, [self.key, "_slice"], state_columns, max_gap, is_first
        ).drop("_run", "_slice")

    def _with_neighbour(
        self,
        df: DataFrame,
        columns: Sequence[str],
        prefix: str,
        direction: Callable[[str], Column],
        boundary_agg: Callable[[str, Column], Column],
    ) -> DataFrame:
        df = self._sliced(df)
        preceding_window = _preceding_rows_window(self._within(direction))
        with_neighbours = df.withColumns(
            {
                f"{prefix}_{name}": F.last(name, ignorenulls=True).over(
                    preceding_window
                )
                for name in columns
            }
        )
        if not self.is_cut:
            return with_neighbours
        carry_aliases = {name: f"_carried_{name}" for name in columns}
        boundary_values = self._slices(df).agg(
            *[
                boundary_agg(
                    name, F.when(F.col(name).isNotNull(), recency_key())
                ).alias(alias)
                for name, alias in carry_aliases.items()
            ]
        )
        preceding_window = _preceding_rows_window(self._across(direction))
        boundary_values = boundary_values.withColumns(
            {
                alias: F.last(alias, ignorenulls=True).over(preceding_window)
                for alias in carry_aliases.values()
            }
        )
        filled_columns = {
            f"{prefix}_{name}": F.coalesce(f"{prefix}_{name}", alias)
            for name, alias in carry_aliases.items()
        }
        return (
            self._attach(with_neighbours, boundary_values)
            .withColumns(filled_columns)
            .drop(*carry_aliases.values())
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: 0 for an unsplit entity, otherwise an id that increases over time."""
        if "_slice" in df.columns:
            return df
        if not self.is_cut:
            return df.withColumns({"_is_cut": F.lit(False), "_slice": F.lit(0)})
        df = df.join(self._entities, self.key, "left").fillna({"_is_cut": False})
        df = df.withColumns({"_day": utc_date("ts"), "_slice": F.lit(0)})
        df = df.join(self._cuts, [self.key, "_day"], "left")
        # Binary search over the day's split points, unrolled to stay in whole-stage codegen.
        for power in reversed(range(self._most_cuts.bit_length())):
            at_or_after_split = F.get(
                "_cuts", F.col("_slice") + (2**power - 1)
            ) <= F.struct("ts", "seq")
            stride = F.when(at_or_after_split, 2**power).otherwise(0)
            df = df.withColumn("_slice", F.col("_slice") + stride)
        slice_id = (F.unix_date("_day") + _DAYS_BEFORE_EPOCH) * _SLICES_PER_DAY + F.col(
            "_slice"
        )
        slice_id = F.when(F.col("_is_cut"), slice_id).otherwise(0)
        return df.withColumn("_slice", slice_id).drop("_day", "_cuts")

    def _slices(self, df: DataFrame) -> GroupedData:
        return df.filter("_is_cut").groupBy(self.key, "_slice", "_is_cut")

    def _attach(self, df: DataFrame, slice_values: DataFrame) -> DataFrame:
        """Join per-slice values on the keys by which the window already partitioned the rows."""
        return df.join(
            slice_values.hint("merge"), [self.key, "_slice", "_is_cut"], "left"
        )

    def _within(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        # Partitioning by `_is_cut` lets a filter on it be pushed down below the window.
        slice_window = Window.partitionBy(self.key, "_slice", "_is_cut")
        return slice_window.orderBy(direction("ts"), direction("seq"))

    def _across(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(direction("_slice"))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    max_gap: timedelta | None,
    merge_condition: Column | None = None,
) -> DataFrame:
    """Merge consecutive partial runs that continue the same state, numbered from 1 in `_run`."""
    window = Window.partitionBy(*keys).orderBy("ts", "seq")
    previous_end = F.lag("ended_at").over(window)
    continues_run = previous_end.isNotNull()
    for name in state_columns:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    if max_gap is not None:
        continues_run &= F.col("ts") <= shift(previous_end, max_gap)
    if merge_condition is not None:
        continues_run &= merge_condition
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial_runs.withColumn("_first_seq", F.when(~continues_run, F.col("seq")))
        .withColumn("_run", F.count("_first_seq").over(running_window))
        .groupBy(*keys, "_run", *state_columns)
        .agg(
            F.min("ts").alias("ts"),
            F.min("_first_seq").alias("seq"),
            F.max("ended_at").alias("ended_at"),
            F.sum("observations").alias("observations"),
        )
    )
