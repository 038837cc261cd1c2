"""Distributed greedy matching of supply to demand, nearest pairs first.

The result equals that of a sequential scan over all sorted pairs. Each map tile scans its own pairs
and tracks lower and upper bounds on each party's remaining amount; a party outside the tile has a
lower bound of zero. Transfers guaranteed by the lower bounds are final. Parties with an unresolved
pair carry over to the next pass, which shifts the grid so that old boundaries fall inside tiles.

Dense inputs are processed in increasing distance bands, with the tile size scaled to the band.
Most parties are fully matched nearby, so their pairs in the wider bands are never generated.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.frames import total, union_all
from kerbside.operators.ranking import rank_all, top_per_group
from kerbside.operators.spatial import (
    LOCATION_COLUMNS,
    with_other_prefix,
    count_tile_halvings,
    to_millimetres,
    pairs_within,
    tile,
)
from kerbside.operators.timeline import Timeline
from kerbside.session import materialize, materialize_with_count, portable

_PARTY_COLUMNS = ["id", "lon", "lat", "amount"]
_MATCH_RESULT_SCHEMA = (
    "id string, lon double, lat double, amount long, other_id string, distance_m double"
)
_TILE_TO_RADIUS_RATIO = 8
_MAX_HALVINGS = 10
# A pair can cross a boundary on each of three axes, so one of four shifts puts it in a single tile.
_GRID_SHIFTS = 4


def match_nearest_first(
    parties: DataFrame, radius_m: float, per_spot: int = 500, max_per_tile: int = 200
) -> DataFrame:
    """Match suppliers to receivers in order of distance, then supplier id, then receiver id.

    `parties` has (id, lon, lat, amount), positive for supply and negative for demand. The result
    has (id, other_id, amount, distance_m) for each supplier-receiver pair with a non-zero transfer.

    Colocated parties are always matched in id order. Each pass pairs only the first `per_spot` of
    them; the next one is a placeholder for the rest, which are deferred to a later pass. A location
    over that limit on both sides is first matched internally, without generating all its pairs.
    Each band is the widest whose tiles hold at most `max_per_tile` locations, but is at least twice
    as wide as the previous band.
    """
    parties, party_count = materialize_with_count(
        parties.where(F.col("amount") != 0).select(*_PARTY_COLUMNS)
    )
    transfer_dfs = []
    if party_count > 2 * per_spot:
        dense_locations, dense_count = materialize_with_count(
            _find_dense_locations(parties, per_spot)
        )
        if dense_count:
            transfers, remaining = _match_colocated(
                parties.join(dense_locations, LOCATION_COLUMNS)
            )
            transfer_dfs.append(transfers)
            parties = materialize(
                parties.join(
                    dense_locations, LOCATION_COLUMNS, "left_anti"
                ).unionByName(remaining)
            )
    halvings = _MAX_HALVINGS + 1
    tile_m = _TILE_TO_RADIUS_RATIO * radius_m
    while halvings:
        max_halvings = halvings - 1 if party_count > max_per_tile else 0
        halvings = (
            count_tile_halvings(parties, tile_m, max_halvings, max_per_tile)
            if max_halvings
            else 0
        )
        transfers = _match_distance_band(parties, radius_m, halvings, per_spot)
        transfer_dfs.append(transfers)
        if halvings:
            parties, party_count = materialize_with_count(
                _remaining_parties(parties, transfers)
            )
    # A pair may transfer its guaranteed amount in one pass and the remainder in another.
    return (
        union_all(transfer_dfs)
        .groupBy("id", "other_id")
        .agg(F.sum("amount").alias("amount"), F.min("distance_m").alias("distance_m"))
    )


def _remaining_parties(parties: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply `transfers` and return the parties that still have supply or demand."""
    signed_amounts = F.stack(
        F.lit(2), "id", "amount", "other_id", -F.col("amount")
    ).alias("id", "gave")
    net_outflows = (
        transfers.select(signed_amounts).groupBy("id").agg(F.sum("gave").alias("gave"))
    )
    remaining_amount = F.col("amount") - F.coalesce("gave", F.lit(0))
    remaining = parties.join(net_outflows, "id", "left").withColumn(
        "amount", remaining_amount
    )
    return remaining.where(F.col("amount") != 0).select(*_PARTY_COLUMNS)


def _match_distance_band(
    parties: DataFrame, radius_m: float, halvings: int, per_spot: int
) -> DataFrame:
    """Return the transfers within `radius_m / 2**halvings`. Inner bands never split a tie."""
    band_m = radius_m / 2**halvings
    tile_m = _TILE_TO_RADIUS_RATIO * band_m
    transfer_dfs = []
    in_band = to_millimetres() < math.floor(1000 * band_m) if halvings else F.lit(True)
    is_unresolved = F.col("other_id").isNull()
    for shift in itertools.cycle(range(_GRID_SHIFTS)):
        labelled = parties.withColumn("gives", F.col("amount") > 0)
        candidates = top_per_group(
            labelled, [*LOCATION_COLUMNS, "gives"], ["id"], per_spot + 1
        ).withColumns(
            {
                "stands_in": F.col("place") > per_spot,
                "tile": F.xxhash64(
                    tile("lon", "lat", tile_m, shift * tile_m / _GRID_SHIFTS)
                ),
            }
        )
        pairs = pairs_within(
            candidates.where("gives"),
            with_other_prefix(candidates.where("not gives")),
            band_m,
        )
        results = (
            pairs.where(in_band)
            .withColumn(
                "walk", F.explode(F.array_distinct(F.array("tile", "other_tile")))
            )
            .repartition("walk")
            .sortWithinPartitions("walk", to_millimetres(), "id", "other_id")
            .mapInPandas(_match_within_tiles, _MATCH_RESULT_SCHEMA)
        )
        results, unresolved_count = materialize_with_count(results, is_unresolved)
        transfer_dfs.append(results.where(~is_unresolved))
        if not unresolved_count:
            return union_all(transfer_dfs)
        placeholders = candidates.where("stands_in").select(
            *LOCATION_COLUMNS, "gives", F.col("id").alias("ahead")
        )
        deferred = labelled.join(placeholders, [*LOCATION_COLUMNS, "gives"]).where(
            F.col("id") > F.col("ahead")
        )
        parties = materialize(
            union_all([results.where(is_unresolved), deferred]).select(*_PARTY_COLUMNS)
        )


def _find_dense_locations(parties: DataFrame, per_spot: int) -> DataFrame:
    """Return locations with over `per_spot` parties on each side, and the amount `matched` there.

    Locations within a millimetre of another are excluded, as pairs between the two would tie with
    their internal pairs.
    """
    is_supplier = F.col("amount") > 0
    quantity = F.abs("amount")
    locations = parties.groupBy(*LOCATION_COLUMNS).agg(
        F.least(F.count_if(is_supplier), F.count_if(~is_supplier)).alias("crowd"),
        F.least(
            total(F.when(is_supplier, quantity)), total(F.when(~is_supplier, quantity))
        ).alias("matched"),
        F.ceil(F.avg(quantity)).alias("step"),
    )
    nearby_pairs = pairs_within(
        locations.where(F.col("crowd") > per_spot), with_other_prefix(locations), 0.001
    )
    return (
        nearby_pairs.groupBy(*LOCATION_COLUMNS, "matched", "step")
        .count()
        .where("count = 1")
        .drop("count")
    )


def _match_colocated(parties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match parties within each dense location; return the transfers and the remaining parties.

    A running total per side, in id order, gives each party an interval. A supplier and a receiver
    transfer the overlap of their intervals. Overlaps are found with an equi-join on buckets sized
    to the mean amount.
    """
    is_supplier = F.col("amount") > 0
    quantity = F.abs("amount")
    order_columns = {"ts": F.timestamp_seconds(F.lit(0)), "seq": F.col("place")}
    ranked = rank_all(parties, ["id"]).withColumns(
        {"queue": F.struct(*LOCATION_COLUMNS, is_supplier), **order_columns}
    )
    ranked = Timeline(ranked, "queue").with_running_total(ranked, "until", quantity)
    interval_start = (F.col("until") - quantity).alias("since")
    ranked = materialize(
        ranked.select(*_PARTY_COLUMNS, interval_start, "until", "matched", "step")
    )
    bucket_index = F.explode(
        F.expr("sequence(since div step, (until - 1) div step)")
    ).alias("number")
    bucketed = ranked.select("*", bucket_index).withColumn(
        "mark", F.struct(*LOCATION_COLUMNS, "number")
    )
    overlap = F.least("until", "other_until") - F.greatest("since", "other_since")
    transfers = (
        bucketed.where(is_supplier)
        .join(
            with_other_prefix(bucketed.where(~is_supplier)),
            F.col("mark") == F.col("other_mark"),
        )
        .select(
            "id", "other_id", overlap.alias("amount"), F.lit(0.0).alias("distance_m")
        )
        .where(F.col("amount") > 0)
        .distinct()
    )
    remainder = F.col("until") - F.greatest("since", "matched")
    remaining = ranked.where(remainder > 0).withColumn(
        "amount", F.when(is_supplier, remainder).otherwise(-remainder)
    )
    return transfers, remaining.select(*_PARTY_COLUMNS)


@dataclass
class _Party:
    """Matching state of a supplier or receiver within one tile."""

    lon: float
    lat: float
    amount: int
    is_local: bool
    stands_in: bool
    undecided: bool = False

    def __post_init__(self) -> None:
        self.least = abs(self.amount) if self.is_local and not self.stands_in else 0
        self.most = math.inf if self.stands_in else abs(self.amount)

    def settle(self, min_transfer: int, max_transfer: float) -> None:
        self.amount -= min_transfer if self.amount > 0 else -min_transfer
        self.least = max(self.least - max_transfer, 0)
        self.most -= min_transfer
        self.undecided |= max_transfer > min_transfer


@portable
def _match_within_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream the sorted pairs and yield each tile's final transfers and unresolved parties."""
    sorted_pairs = itertools.chain.from_iterable(
        batch.itertuples(index=False) for batch in batches
    )
    for tile_id, pairs in itertools.groupby(sorted_pairs, key=lambda pair: pair.walk):
        parties_by_id: dict[str, _Party] = {}
        rows = []
        for pair in pairs:
            if pair.id not in parties_by_id:
                parties_by_id[pair.id] = _Party(
                    pair.lon,
                    pair.lat,
                    pair.amount,
                    pair.tile == tile_id,
                    pair.stands_in,
                )
            if pair.other_id not in parties_by_id:
                parties_by_id[pair.other_id] = _Party(
                    pair.other_lon,
                    pair.other_lat,
                    pair.other_amount,
                    pair.other_tile == tile_id,
                    pair.other_stands_in,
                )
            supplier = parties_by_id[pair.id]
            receiver = parties_by_id[pair.other_id]
            if max_transfer := min(supplier.most, receiver.most):
                if min_transfer := min(supplier.least, receiver.least):
                    rows.append(
                        (
                            pair.id,
                            None,
                            None,
                            min_transfer,
                            pair.other_id,
                            pair.distance_m,
                        )
                    )
                supplier.settle(min_transfer, max_transfer)
                receiver.settle(min_transfer, max_transfer)
        rows += [
            (party_id, party.lon, party.lat, party.amount, None, None)
            for party_id, party in parties_by_id.items()
            if party.is_local and party.undecided
        ]
        if rows:
            yield pd.DataFrame(
                rows, columns=[*_PARTY_COLUMNS, "other_id", "distance_m"]
            )
