"""Shortest and fastest routes through the road network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import valid_reading_or_null, weighted_mean
from roadbeat.operators.demand import planned_vehicles
from roadbeat.operators.graphs import find_shortest_paths, find_reachable_nodes
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.trajectories import moves, with_junction
from roadbeat.plans.trips.visits import ROUTE_SEPARATOR
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

# Floor on observed speed, so that links with only stationary readings remain traversable.
_MIN_SPEED = 1.0


def roads_to_edges(roads: DataFrame) -> DataFrame:
    """Convert road links to graph edges weighted by length."""
    return roads.select(
        col("from_node").alias("tail"),
        col("to_node").alias("head"),
        col("length").alias("cost"),
        "link",
    )


def find_shortest_road_paths(
    pairs: DataFrame, roads: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return the shortest ``path`` and its ``path_length`` for each reachable node pair."""
    node_pairs = pairs.select(source_col, target_col).toDF("source", "target")
    routes = find_shortest_paths(roads_to_edges(roads), node_pairs)
    column_mapping = {"source": source_col, "target": target_col, "cost": "path_length"}
    return routes.withColumnsRenamed(column_mapping)


def _layered_node(node_col: str) -> Column:
    """Build a (layer, id) node key. One layer per cost metric lets a single search cover them all."""
    return struct("layer", col(node_col).alias("id"))


def _build_layered_edges(
    roads: DataFrame, tail_col: str, head_col: str, costs: dict[str, Column]
) -> DataFrame:
    layers = (
        struct(lit(name).alias("layer"), cost.alias("cost"))
        for name, cost in costs.items()
    )
    return roads.select(tail_col, head_col, inline(array(*layers))).select(
        _layered_node(tail_col).alias("tail"),
        _layered_node(head_col).alias("head"),
        "cost",
    )


def _cost_per_layer(layer_col: str, layer_names: list[str]) -> list[Column]:
    return [
        F.min(when(col(layer_col) == name, col("cost"))).alias(name)
        for name in layer_names
    ]


def compute_fastest_times(
    demands: DataFrame, roads: DataFrame, stats: DataFrame
) -> DataFrame:
    """Compute each planned OD pair's minimum travel time at free-flow and observed mean speeds."""
    observed_speeds = stats.groupBy("link").agg(
        weighted_mean(valid_reading_or_null("vspeed"), "vcount").alias("speed")
    )
    clamped_speeds = observed_speeds.filter(isnotnull("speed")).withColumn(
        "speed", greatest("speed", lit(_MIN_SPEED))
    )
    costs = {
        "free_flow_seconds": col("length") / col("free_flow_speed"),
        "observed_seconds": col("length") / coalesce("speed", "free_flow_speed"),
    }
    edges = _build_layered_edges(
        roads.join(clamped_speeds, "link", "left"), "from_node", "to_node", costs
    )
    od_pairs = materialize(demands.select("orig", "dest").distinct(), "pairs")
    layered_pairs = od_pairs.withColumn("layer", explode(lit(list(costs)))).select(
        _layered_node("orig").alias("source"), _layered_node("dest").alias("target")
    )
    travel_times = (
        find_shortest_paths(edges, layered_pairs)
        .groupBy(col("source.id").alias("orig"), col("target.id").alias("dest"))
        .agg(*_cost_per_layer("source.layer", list(costs)))
    )
    return od_pairs.join(travel_times, ["orig", "dest"], "left")


def assign_to_routes(demands: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the planned vehicles per link using all-or-nothing shortest-path assignment."""
    planned = materialize(planned_vehicles(demands), "planned")
    loads = (
        planned.join(
            find_shortest_road_paths(planned, roads, "orig", "dest"), ["orig", "dest"]
        )
        .select(explode("path").alias("link"), "vehicles")
        .groupBy("link")
        .agg(F.sum("vehicles").alias("planned_vehicles"), count("*").alias("od_pairs"))
    )
    return roads.select("link").join(loads, "link", "left").fillna(0)


def missing_links(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Find the shortest path between a vehicle's consecutive links where they are not adjacent."""
    gaps = with_junction(moves(trajectories, roads), roads).filter(
        "left_at != joined_at"
    )
    gaps = materialize(gaps, "route-holes")
    gap_paths = find_shortest_road_paths(gaps, roads, "left_at", "joined_at")
    return null_safe_join(gaps, gap_paths, ["left_at", "joined_at"], "left").select(
        "name",
        "t",
        "from_link",
        "to_link",
        array_join("path", ROUTE_SEPARATOR).alias("missing_path"),
        array_size("path").alias("missing_links"),
        col("path_length").alias("missing_length"),
    )


def find_busiest_link_catchment(stats: DataFrame, roads: DataFrame) -> DataFrame:
    """Find all links upstream of the busiest link, with the minimum hops and metres to its start."""
    totals = stats.groupBy("link").agg(F.sum("vcount").alias("positions"))
    busiest = totals.join(roads, "link").orderBy(desc("positions"), "link").limit(1)
    busiest = materialize(busiest.select("link", "from_node"), "busiest-link")
    costs = {"hops": lit(1.0), "distance": col("length")}
    reversed_edges = _build_layered_edges(roads, "to_node", "from_node", costs)
    sources = busiest.withColumn("layer", explode(lit(list(costs)))).select(
        _layered_node("from_node").alias("source")
    )
    costs_to_target = (
        find_reachable_nodes(reversed_edges, sources)
        .groupBy(col("node.id").alias("to_node"))
        .agg(*_cost_per_layer("node.layer", list(costs)))
    )
    is_target = col("link") == col("target")
    return (
        null_safe_join(roads, costs_to_target, "to_node", "left")
        .withColumn("target", busiest.select("link").scalar())
        .filter(is_target | isnotnull("hops"))
        .select(
            "link",
            "target",
            when(is_target, 0).otherwise(col("hops") + 1).cast("int").alias("hops"),
            when(is_target, 0.0)
            .otherwise(col("distance") + col("length"))
            .alias("distance"),
        )
    )


@job
def fastest_od_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned OD pair's minimum travel time at free-flow and observed speeds."""
    return compute_fastest_times(
        *read_tables(spark, data_dir, "trip_demands", "road_links", "link_stats")
    )


@job
def assign_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign planned trips to their shortest routes to compute the load on each link."""
    return assign_to_routes(*read_tables(spark, data_dir, "trip_demands", "road_links"))


@job
def repair_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the links that vehicles traversed during gaps in their trajectories."""
    return missing_links(*read_tables(spark, data_dir, "trajectories", "road_links"))


@job
def upstream_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links upstream of the busiest link, which its closure would affect."""
    return find_busiest_link_catchment(
        *read_tables(spark, data_dir, "link_stats", "road_links")
    )
