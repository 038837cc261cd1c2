"""Mixing sources to target weights by systematic sampling.

Within a source, documents are assigned consecutive intervals whose length is their expected number
of copies. The intervals are shifted by a single random offset, and a document is emitted once per
integer in its interval, so its copy count is always the expected value rounded down or up. Sorting
documents by size keeps each source's word count within one maximum document length of its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.columns import document_text, pack_row, word_count
from kerbside.operators.frames import total
from kerbside.operators.ranking import rank_all
from kerbside.session import broadcast_if_small, materialize, materialize_with_count

Weights = Mapping[str | None, float] | Sequence[float]

# Each (source, size) group is hashed into this many blocks, each with this many slices.
_FAN_OUT = 64
_CELL_KEYS = ["source_key", "size", "block", "slice"]
_CELL_SORT_KEYS = ["lot", "doc_id"]
# Sum expected copies as exact decimals so that summation order cannot shift an interval boundary.
_DECIMAL_TYPE = "decimal(26, 12)"


class SourceMix:
    """A weighted sample of `docs` by `source`. `targets` holds each source's target word count.

    A total of `budget` times the corpus word count is allocated by weight. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed to sources below their cap.
    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to sources in code point order. Null is a separate source and sorts last.

    The result depends only on the rows and the seed, not on row order or partitioning. Texts are
    never truncated; null and empty texts have size 0 and are sampled at their source's rate.
    Duplicate rows and rows with a null id are sampled normally. A source with no words produces no
    copies, and empty input gives an empty result.

    To limit skew, a row duplicated more than `max_cell_rows` times is spread across several tasks.
    This threshold does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
        max_cell_rows: int = 100_000,
    ):
        if not (budget >= 0 and max_repeats >= 1):
            raise ValueError(
                "the budget may not be negative, and max_repeats must be positive"
            )
        self._docs, self._seed = docs, seed
        self._measured = materialize(self._placed(F.col("source")))
        cells = self._measured.groupBy("source", *_CELL_KEYS).count()
        is_skewed = F.col("count") > max_cell_rows
        cells, num_skewed = materialize_with_count(cells, is_skewed)
        self._flooded = (
            broadcast_if_small(cells.filter(is_skewed).select(*_CELL_KEYS))
            if num_skewed
            else None
        )
        sizes = cells.groupBy("source").agg(
            F.expr("sum(size * count)").alias("source_size")
        )
        self.targets = _with_targets(
            materialize(_with_weights(sizes, weights)), budget, max_repeats
        )
        self._cells = _cell_starts(cells.drop("source"), self.targets, seed)

    def plan(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row.

        Reuses the sizes materialized for the targets, so the text is not read again.
        """
        df = self._with_copies(self._measured)
        return df.select("doc_id", "source", "size", "source_size", "target", "copies")

    def rows(self) -> DataFrame:
        """Return the sampled rows with all columns, each repeated by its planned copy count."""
        copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            self._with_copies(self._placed(pack_row()))
            .select("row", copy)
            .select("row.*")
        )

    def _placed(self, extra_col: Column) -> DataFrame:
        """Assign each document its cell keys and a hash, `lot`, that orders it within the cell."""
        doc_hash = F.col("lot")
        return self._docs.select(
            extra_col,
            "doc_id",
            _source_key(F.col("source")).alias("source_key"),
            F.coalesce(word_count(F.col("text")), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(self._seed), "doc_id", document_text()).alias("lot"),
        ).withColumns(
            {
                "block": F.pmod(doc_hash, _FAN_OUT),
                "slice": F.pmod(F.shiftright(doc_hash, 32), _FAN_OUT),
            }
        )

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        if self._flooded is None:
            df = self._ranked_in_cells(docs)
        else:
            regular, skewed = (
                docs.join(self._flooded, _CELL_KEYS, how) for how in ("anti", "semi")
            )
            df = self._ranked_in_cells(regular).unionByName(
                self._ranked_across_tasks(skewed)
            )
        offset = (F.col("before").cast("decimal(14, 0)") * F.col("expected")).cast(
            _DECIMAL_TYPE
        )
        df = df.withColumn("start", F.col("start") + offset)
        num_copies = F.floor(F.col("start") + F.col("expected")) - F.floor("start")
        return df.withColumn("copies", num_copies.cast("long"))

    def _ranked_in_cells(self, docs: DataFrame) -> DataFrame:
        """Join each row to its cell and add `before`, its zero-based rank within the cell."""
        # A left join is equivalent here and avoids a null filter that would recompute word counts.
        df = docs.join(self._cells.hint("merge"), _CELL_KEYS, "left")
        window = Window.partitionBy(*_CELL_KEYS).orderBy(*_CELL_SORT_KEYS)
        return df.withColumn("before", F.row_number().over(window) - 1)

    def _ranked_across_tasks(self, docs: DataFrame) -> DataFrame:
        """Rank rows in cells too large for one task, using materialized row ids to break ties."""
        with_ids = materialize(
            docs.withColumn("ticket", F.monotonically_increasing_id())
        )
        ranked = rank_all(with_ids, [*_CELL_KEYS, *_CELL_SORT_KEYS, "ticket"])
        min_ranks = ranked.groupBy(*_CELL_KEYS).agg(F.min("place").alias("first"))
        df = ranked.join(
            broadcast_if_small(min_ranks.join(self._cells.hint("merge"), _CELL_KEYS)),
            _CELL_KEYS,
        )
        df = df.withColumn("before", F.col("place") - F.col("first"))
        return df.drop("ticket", "place", "first")


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add `target` by raising the words per unit weight until uncapped sources fill the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    word_budget = budget * sources.agg(total("source_size")).first()[0]
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        allocated, uncapped_weight = sources.agg(
            total(F.when(is_capped, cap)), total(F.when(~is_capped, weight))
        ).head()
        if (
            not uncapped_weight
            or (updated := (word_budget - allocated) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = updated


def _with_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        source_keys = F.array(*[_source_key(F.lit(name)) for name in weights])
        weight_index = F.array_position(source_keys, _source_key(F.col("source"))) - 1
    else:
        sizes = rank_all(sizes, [F.col("source").asc_nulls_last()])
        weight_index = (F.col("place") - 1) % len(values)
    weight = F.coalesce(F.get(F.lit(values), weight_index.cast("int")), F.lit(0.0))
    return sizes.select("source", "source_size", weight.alias("weight"))


def _cell_starts(cells: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add each cell's `expected` copies per document and its `start` offset within the source."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = targets.select(
        _source_key(F.col("source")).alias("source_key"),
        "source_size",
        "target",
        rate.cast("decimal(20, 12)").alias("expected"),
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(10**9)) / 10**9
    start = offset.cast(_DECIMAL_TYPE) + F.col("before").cast("decimal(14, 0)") * F.col(
        "expected"
    )
    cells = _with_prefix_sum(cells, _CELL_KEYS).join(
        broadcast_if_small(rates), "source_key"
    )
    return cells.withColumn("start", start.cast(_DECIMAL_TYPE)).drop("count", "before")


def _with_prefix_sum(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `count` partitioned by the first of `keys`.

    The sum is computed one key level at a time, so window partition size is bounded by a source's
    number of distinct document sizes, regardless of how many documents it has.
    """
    *parent_keys, sort_key = keys
    local_sum = _exclusive_prefix_sum("count", parent_keys, [sort_key])
    if len(parent_keys) == 1:
        return cells.withColumn("before", local_sum)
    parent_sums = _with_prefix_sum(
        cells.groupBy(*parent_keys).agg(F.sum("count").alias("count")), parent_keys
    )
    cells = cells.join(parent_sums.drop("count").hint("merge"), parent_keys)
    return cells.withColumn("before", F.col("before") + local_sum)


def _exclusive_prefix_sum(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
