"""Plans for proximity analysis, rebalancing and capacity planning on the current network."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import neighbours, roads
from kerbside.dashboard.board import DEFAULT_SPAN
from kerbside.dashboard.layers import (
    COUNTERS,
    PARKING,
    STATIONS,
    TRAFFIC,
    Layer,
    layer_features,
)
from kerbside.planning import capacity, driving, rebalancing, routes, shifts
from kerbside.plans.defaults import REPORT_TIME
from kerbside.sources.catalog import Catalog


def nearest_stations_with_bikes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find each station's nearest neighbours that currently have bikes.

    Returns up to three open stations within one kilometre that reported in the last seven minutes.
    """
    return neighbours.nearest_with_bikes(_reporting_stations(spark, data_dir, as_of))


def parking_near_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize public bike parking within walking distance of each station.

    Includes racks and spaces within 300 metres, where riders can park when the station is full.
    """
    return neighbours.parking_nearby(
        *_load_layer_entities(spark, data_dir, as_of, STATIONS, PARKING)
    )


def station_walk_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Cluster stations by walking distance to find isolated parts of the network.

    Clusters are connected components with edges of at most 400 metres, each labelled with its
    lowest station id.
    """
    return neighbours.walk_clusters(
        *_load_layer_entities(spark, data_dir, as_of, STATIONS)
    )


def counter_nearest_segment(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Match each bike counter to its nearest road segment.

    Counters with no segment within 100 metres are kept with a null segment.
    """
    return roads.nearest_segment(
        *_load_layer_entities(spark, data_dir, as_of, COUNTERS, TRAFFIC)
    )


def congestion_corridors(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Group adjacent congested road segments into corridors.

    Returns one row per segment, with its corridor's size to help identify long traffic jams.
    """
    return roads.find_congested_corridors(
        *_load_layer_entities(spark, data_dir, as_of, TRAFFIC)
    )


def road_distance_to_station(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the road distance from each segment to the nearest station with bikes.

    A station serves the junctions within 100 metres. The distance is null if no such station is
    reachable.
    """
    return roads.distance_to_bikes(
        *_load_layer_entities(spark, data_dir, as_of, TRAFFIC, STATIONS)
    )


def rebalancing_needs(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the current bike surplus or deficit for each open station.

    Target occupancy is 50%. A station needs rebalancing when its occupancy is above 80% or below
    20%.
    """
    return rebalancing.compute_station_needs(
        _reporting_stations(spark, data_dir, as_of)
    ).select("id", "name", "free_bikes", "docks", "target_bikes", "surplus", "need")


def rebalancing_moves(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Plan bike transfers from surplus to deficit stations, nearest pairs first.

    No transfer exceeds two kilometres or takes a station past the 50% occupancy target.
    """
    return rebalancing.plan_moves(_reporting_stations(spark, data_dir, as_of))


def rebalancing_van_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Plan van routes that pick up and drop off bikes while avoiding congested roads.

    Returns one row per stop. Together the routes cover exactly the planned moves. One-way rules
    apply if present in the catalog, and `no_road` flags legs with no path in the road network.
    """
    stations = _reporting_stations(spark, data_dir, as_of)
    (segments,) = _load_layer_entities(spark, data_dir, as_of, TRAFFIC)
    return routes.plan_van_routes(
        stations, segments, rules=_read_road_rules(spark, data_dir)
    )


def rebalancing_shift_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Plan routes for on-duty vans, starting at their depots and respecting their capacity.

    Rows without a van represent work the fleet cannot complete before its shifts end.
    """
    catalog = Catalog(spark, data_dir)
    stations = _reporting_stations(spark, data_dir, as_of)
    (segments,) = _load_layer_entities(spark, data_dir, as_of, TRAFFIC)
    network = driving.RoadNetwork(
        segments, _read_road_rules(spark, data_dir), routes.FleetConfig().speeds
    )
    return shifts.plan_shifts(
        stations, network, catalog["vans"], catalog["depots"], as_of
    )


def station_drive_times(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """The quickest drive between all stations within two kilometres of each other, both ways.

    It follows the present traffic and the one-way rules, however far that leads round.
    """
    stations, segments = _load_layer_entities(spark, data_dir, as_of, STATIONS, TRAFFIC)
    network = driving.RoadNetwork(segments, _read_road_rules(spark, data_dir))
    return driving.compute_drive_times(stations, network)


def station_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each station's start-of-day bike count from its historical daily fluctuations."""
    return rebalancing.compute_opening_stock(Catalog(spark, data_dir)[STATIONS.table])


def stations_needing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by how often they were full.

    The top-ranked stations reject the most returns and have priority for additional docks.
    """
    return capacity.rank_by_dock_shortage(Catalog(spark, data_dir)[STATIONS.table])


def new_station_sites(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Select ten sites that cover the most bike parking not yet served by a station.

    Racks are a proxy for cycling demand, and the coverage radius is 300 metres. Selection is
    greedy: each site is scored only on parking that earlier sites do not cover.
    """
    return capacity.select_new_sites(
        *_load_layer_entities(spark, data_dir, as_of, STATIONS, PARKING)
    )


def estimate_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals and returns lost while stations were empty or full.

    Returns one row per station, with the average daily shortfall as `extra_bikes` and
    `extra_docks`.
    """
    catalog = Catalog(spark, data_dir)
    return capacity.compute_unmet_demand(
        catalog[STATIONS.table], catalog[COUNTERS.table]
    )


def _load_layer_entities(
    spark: SparkSession, data_dir: str, as_of: datetime, *layers: Layer
) -> list[DataFrame]:
    """Load the map features at `as_of`, returning one DataFrame per layer."""
    return list(layer_features(Catalog(spark, data_dir), layers, as_of).values())


def _reporting_stations(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Return the latest record for each station that reported within `DEFAULT_SPAN`."""
    return STATIONS.features(
        Catalog(spark, data_dir)[STATIONS.table], as_of, DEFAULT_SPAN
    )


def _read_road_rules(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the optional table of one-way rules, or return None if it does not exist."""
    catalog = Catalog(spark, data_dir)
    return catalog["road_rules"] if catalog.names("road_rules") else None
