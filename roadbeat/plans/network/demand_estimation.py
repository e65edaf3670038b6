"""Origin-destination (OD) demand estimation from link statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    spark_partition_id,
    try_divide,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import is_valid_reading
from roadbeat.operators.demand import planned_vehicles
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.operators.trajectories import join_roads
from roadbeat.plans.network.routing import find_shortest_road_paths
from roadbeat.schemas import TICK_SECONDS
from roadbeat.session import setting
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import iterate, materialize

# Speeds above this multiple of the free-flow speed are outliers and are capped.
_MAX_SPEED_RATIO = 1.5

# Links without traffic have no rows. Floor their count so that its logarithm is defined.
_MIN_PASSAGES = 0.01

# Regularisation weight of the seed relative to the counts, and the relative convergence tolerance.
SEED_WEIGHT = 0.005
TOLERANCE = 0.01

# Kept low because every step triggers a new broadcast and a fit takes over a hundred steps.
MAX_BROADCAST_LINKS = 5_000

# When disabled, a join on block and link accepts inputs partitioned by block only.
_CO_PARTITION_CONF_KEY = "spark.sql.requireAllClusterKeysForCoPartition"

_STEPS_PER_PASS = 10
_PASSES_WITH_MOMENTUM = 30
# Upper bound, with a safety margin, on the sensitivity of the residuals to the link multipliers.
_MAX_RESPONSE_RATE = 1.2


def estimate_link_passages(stats: DataFrame, roads: DataFrame) -> DataFrame:
    """Estimate the vehicle passages per road link as total distance driven divided by link length.

    Counting position records instead would overcount slow vehicles.
    """
    capped_speed = least("vspeed", _MAX_SPEED_RATIO * col("free_flow_speed"))
    return (
        join_roads(
            stats.filter(is_valid_reading("vspeed")), roads, "length", "free_flow_speed"
        )
        .groupBy("link")
        .agg(
            F.sum(col("vcount") * TICK_SECONDS * capped_speed / col("length")).alias(
                "passages"
            )
        )
    )


def fit_to_counts(
    routes: DataFrame,
    counts: DataFrame,
    tolerance: float = TOLERANCE,
    max_broadcast_links: int = MAX_BROADCAST_LINKS,
) -> DataFrame:
    """Scale each OD pair's ``seed`` trips so that link loads along its ``path`` fit ``passages``.

    The counts underdetermine the OD matrix and may be inconsistent. The objective is therefore the
    relative entropy between link loads and counts, plus ``SEED_WEIGHT`` times that between trips
    and seeds. It has a unique, strictly positive optimum. Seeds are first scaled to the total count.

    Each link has a Lagrange multiplier (``pull``), and a pair's trips are its seed times the
    exponential of its links' mean multiplier. At the optimum, each link's log ratio of count to
    load (``miss``) equals ``SEED_WEIGHT`` times its multiplier. The residual of that equation
    (``gap``), divided by ``SEED_WEIGHT``, bounds the error of the trips. Links missing from
    ``counts`` are ignored, so partial count coverage is supported.

    Routes are partitioned into blocks once and are not reshuffled between steps. Multipliers are
    replicated per block, so a step shuffles one row per block and link regardless of link skew.
    They are broadcast, which goes through the driver, only for up to ``max_broadcast_links`` links.
    """
    route_links = routes.select("orig", "dest", "seed", explode("path").alias("link"))
    route_links = materialize(
        null_safe_join(route_links, counts.hint("shuffle_hash"), "link"), "route-links"
    )
    loads = route_links.groupBy("link", "passages").agg(F.sum("seed").alias("load"))
    scale, num_links = loads.agg(
        try_divide(F.sum("passages"), F.sum("load")), count("*")
    ).first()
    num_partitions = estimate_shuffle_partitions(route_links)
    # Routes from the same origin share many links, so co-locating them reduces replication.
    blocks = route_links.repartitionByRange(num_partitions, "orig", "dest").withColumns(
        {"block": spark_partition_id(), "seed": col("seed") * (scale or 1.0)}
    )
    blocks = materialize(blocks, "route-blocks")
    pair_keys = ("block", "orig", "dest")
    route_links = blocks.repartition(num_partitions, "block").sortWithinPartitions(
        *pair_keys
    )
    trips = col("seed") * exp(avg("pull").over(Window.partitionBy(*pair_keys)))
    replica_agg_exprs = [
        F.max(name).alias(name) for name in ("pull", "move", "passages")
    ]
    log_count_ratio = log(
        col("passages") / F.sum("load").over(Window.partitionBy("link"))
    )
    residual = col("miss") - SEED_WEIGHT * col("pull")

    def join_multipliers(
        df: DataFrame, multipliers: DataFrame, *columns: str
    ) -> DataFrame:
        multipliers = multipliers.selectExpr(
            "block AS _block", "link AS _link", *columns
        )
        if num_links <= max_broadcast_links:
            multipliers = broadcast(multipliers)
        else:
            # Without the hint, Spark would auto-broadcast at every step if the multipliers fit.
            multipliers = multipliers.repartition(num_partitions, "_block").hint(
                "shuffle_hash"
            )
        return df.join(multipliers, expr("block = _block AND link <=> _link"))

    def run_pass(multipliers: DataFrame, number: int) -> DataFrame:
        step_size, momentum = compute_step_sizes(number)
        delta = step_size * residual + momentum * col("move")
        update_exprs = {"pull": col("pull") + delta, "move": delta, "gap": residual}
        for _ in range(_STEPS_PER_PASS):
            link_trips = join_multipliers(
                route_links, multipliers, "pull", "move"
            ).withColumn("trips", trips)
            replicas = link_trips.groupBy("block", "link").agg(
                *replica_agg_exprs, F.sum("trips").alias("load")
            )
            multipliers = replicas.withColumn("miss", log_count_ratio).withColumns(
                update_exprs
            )
        return multipliers

    zero_columns = dict.fromkeys(("pull", "move"), lit(0.0))
    initial_state = blocks.select("block", "link").distinct().withColumns(zero_columns)
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialised.
        route_links.persist().count()
        with setting(route_links.sparkSession, _CO_PARTITION_CONF_KEY, "false"):
            multipliers = iterate(
                initial_state,
                run_pass,
                F.abs("gap") > SEED_WEIGHT * tolerance,
                "link-pulls",
            )
    finally:
        route_links.unpersist()
    # The residual was computed before the last update, so revert that update.
    final_multipliers = multipliers.withColumn("pull", col("pull") - col("move"))
    return (
        join_multipliers(blocks, final_multipliers, "pull", "miss")
        .groupBy("orig", "dest", "seed")
        .agg(
            (col("seed") * exp(avg("pull"))).alias("trips"),
            exp(F.max(F.abs("miss"))).alias("worst_count_ratio"),
        )
        .drop("seed")
    )


def compute_step_sizes(number: int) -> tuple[float, float]:
    """Return the step size and momentum coefficient for the given pass number.

    On any network, the sensitivity of the residuals to the multipliers ranges from ``SEED_WEIGHT``
    to just over 1, so Polyak's heavy-ball method needs no line search. The first pass and any after
    ``_PASSES_WITH_MOMENTUM`` use steps without momentum, which are guaranteed to converge.
    """
    if not 0 < number <= _PASSES_WITH_MOMENTUM:
        return 1 / (1 + SEED_WEIGHT), 0.0
    sqrt_min = SEED_WEIGHT**0.5
    sqrt_max = _MAX_RESPONSE_RATE**0.5
    return (
        4 / (sqrt_max + sqrt_min) ** 2,
        ((sqrt_max - sqrt_min) / (sqrt_max + sqrt_min)) ** 2,
    )


def estimate_trips(stats: DataFrame, roads: DataFrame, demands: DataFrame) -> DataFrame:
    """Estimate the trips for each planned OD pair over the period covered by the statistics.

    Planned demand only defines the pairs and seeds their proportions; volumes are fitted to the
    counts, assuming every trip takes its shortest route. ``worst_count_ratio`` is the largest
    factor between fitted load and count on any link of the route, so 1 is a perfect fit. Pairs
    without a route do not contribute to the counts and get a null estimate.
    """
    planned = materialize(planned_vehicles(demands).filter("orig != dest"), "planned")
    routes = planned.withColumnRenamed("vehicles", "seed").join(
        find_shortest_road_paths(planned, roads, "orig", "dest"), ["orig", "dest"]
    )
    counts = roads.join(estimate_link_passages(stats, roads), "link", "left").select(
        "link", greatest("passages", lit(_MIN_PASSAGES)).alias("passages")
    )
    fitted = materialize(
        fit_to_counts(routes, materialize(counts, "passages")), "fitted-trips"
    )
    return planned.join(fitted, ["orig", "dest"], "left").select(
        "orig",
        "dest",
        col("trips").alias("estimated_trips"),
        (col("trips") / fitted.agg(F.sum("trips")).scalar()).alias("estimated_share"),
        (col("vehicles") / planned.agg(F.sum("vehicles")).scalar()).alias(
            "planned_share"
        ),
        "worst_count_ratio",
    )


@job
def estimate_od_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the OD matrix from link counts, without using vehicle trajectories."""
    return estimate_trips(
        *read_tables(spark, data_dir, "link_stats", "road_links", "trip_demands")
    )
