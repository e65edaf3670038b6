"""Graph analysis of the road network: congestion clusters and link centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from roadbeat.catalog import job
from roadbeat.functions.readings import is_congested
from roadbeat.operators.graphs import compute_pagerank, with_connected_components
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.link_stats import aggregate_road_minutes
from roadbeat.operators.trajectories import moves
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize


def find_congestion_clusters(stats: DataFrame, roads: DataFrame) -> DataFrame:
    """Group each minute's congested links into connected components.

    Links are modelled as edges rather than vertices, which avoids generating all link pairs at a
    junction with many congested links.
    """
    congested = (
        aggregate_road_minutes(
            stats, roads, "from_node", "to_node", "length", "free_flow_speed"
        )
        .filter(is_congested("speed"))
        .select("minute_start", "link", "length", "from_node", "to_node")
        .withColumnsRenamed({"from_node": "a", "to_node": "b"})
    )
    members = with_connected_components(
        materialize(congested, "congested"), "minute_start"
    )
    clusters = members.groupBy("minute_start", "component").agg(
        F.min("link").alias("cluster_id"),
        count("*").alias("cluster_links"),
        F.sum("length").alias("cluster_length"),
    )
    return null_safe_join(members, clusters, ["minute_start", "component"]).drop(
        "length", "component"
    )


def compute_link_pagerank(
    trajectories: DataFrame,
    roads: DataFrame,
    damping: float = 0.85,
    relative_error: float = 5e-4,
) -> DataFrame:
    """Compute the PageRank of road links, weighted by observed link-to-link transitions."""
    transitions = moves(trajectories, roads).groupBy("from_link", "to_link").count()
    transitions = materialize(transitions, "moves")
    outflows = transitions.groupBy("from_link").agg(F.sum("count").alias("moves_out"))
    edges = null_safe_join(transitions, outflows, "from_link").select(
        col("from_link").alias("tail"),
        col("to_link").alias("head"),
        (col("count") / col("moves_out")).alias("chance"),
    )
    scores = compute_pagerank(
        roads.select(col("link").alias("node")), edges, damping, relative_error
    )
    inflows = transitions.groupBy(col("to_link").alias("node")).agg(
        F.sum("count").alias("moves_in")
    )
    return scores.join(inflows, "node", "left").select(
        col("node").alias("link"),
        coalesce("moves_in", lit(0)).alias("moves_in"),
        "score",
    )


@job
def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster links congested in the same minute to distinguish gridlock from local hotspots."""
    return find_congestion_clusters(
        *read_tables(spark, data_dir, "link_stats", "road_links")
    )


@job
def link_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each link by its PageRank over the observed link-to-link transitions."""
    return compute_link_pagerank(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )
