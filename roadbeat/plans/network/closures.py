"""Estimate the impact of single-link closures on planned traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, when

from roadbeat.catalog import job
from roadbeat.operators.demand import planned_vehicles
from roadbeat.operators.graphs import find_detour_costs
from roadbeat.plans.network.routing import roads_to_edges, find_shortest_road_paths
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

# Increases in route length up to this tolerance are treated as rounding error.
_TOLERANCE_METRES = 0.001


def compute_closure_impacts(demands: DataFrame, roads: DataFrame) -> DataFrame:
    """For each link, aggregate the planned trips that closing it alone would disconnect or detour.

    Only links on an origin-destination pair's shortest path can affect that pair, so paths are
    recomputed only for those closures. Ties between shortest paths do not matter: a link whose
    closure has an impact lies on all of them.
    """
    planned = materialize(planned_vehicles(demands).filter("orig != dest"), "planned")
    routed = planned.join(
        find_shortest_road_paths(planned, roads, "orig", "dest"), ["orig", "dest"]
    )
    scenarios = routed.select(
        col("orig").alias("source"),
        col("dest").alias("target"),
        explode("path").alias("closed"),
        "path_length",
        "vehicles",
    )
    scenarios = materialize(scenarios, "closures")
    join_keys = ["source", "target", "closed"]
    detours = scenarios.join(
        find_detour_costs(roads_to_edges(roads), scenarios.select(*join_keys)),
        join_keys,
        "left",
    )

    extra_metres = col("cost") - col("path_length")
    vehicles = col("vehicles")
    impacts = detours.groupBy(col("closed").alias("link")).agg(
        count_if(extra_metres.isNull()).alias("stranded_pairs"),
        F.sum(when(extra_metres.isNull(), vehicles)).alias("stranded_vehicles"),
        F.sum(when(extra_metres > _TOLERANCE_METRES, vehicles)).alias(
            "detoured_vehicles"
        ),
        F.sum(when(extra_metres > _TOLERANCE_METRES, vehicles * extra_metres)).alias(
            "extra_vehicle_metres"
        ),
    )
    return roads.select("link").join(impacts, "link", "left").fillna(0)


@job
def link_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many vehicles each link's closure would strand or detour."""
    return compute_closure_impacts(
        *read_tables(spark, data_dir, "trip_demands", "road_links")
    )
