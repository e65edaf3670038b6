"""Link speed time series: smoothing, congestion, outliers, spillback and capacity."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    stddev_pop,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import is_congested, is_finite, valid_reading_or_null
from roadbeat.functions.times import MINUTE
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.link_stats import (
    aggregate_by_link_and_time,
    mean_speed,
    aggregate_road_minutes,
    get_road_observations,
)
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.operators.quantiles import compute_histogram, median
from roadbeat.operators.sequences import with_bounded_window, runs
from roadbeat.sources.tables import read_table, read_tables
from roadbeat.workspace import materialize


def compute_rolling_speed(stats: DataFrame, seconds: int) -> DataFrame:
    """Compute each link's vehicle count and mean speed over the window ``(t - seconds, t]``."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - seconds, 0)
        speed_sum, weight = (
            F.sum(name).over(frame) for name in ("speed_sum", "speed_weight")
        )
        return {
            "rolling_count": F.sum("vcount").over(frame),
            "rolling_speed": try_divide(speed_sum, weight),
        }

    observations = aggregate_by_link_and_time(stats, valid_reading_or_null("vspeed"))
    observations = observations.withColumn("second", unix_seconds("event_time"))
    num_partitions = estimate_shuffle_partitions(stats)
    return with_bounded_window(
        observations,
        ["link"],
        "second",
        build_rolling_columns,
        back=seconds,
        tasks=num_partitions,
    ).select("link", "event_time", "vcount", "rolling_count", "rolling_speed")


def find_congestion_episodes(
    stats: DataFrame, roads: DataFrame, min_seconds: int = MINUTE, max_gap: int = 15
) -> DataFrame:
    """Find runs of consecutive congested observations per link lasting at least ``min_seconds``."""
    observations = get_road_observations(stats, roads, "free_flow_speed").withColumns(
        {"second": unix_seconds("event_time"), "slow": is_congested("speed")}
    )
    measures = {"vcount": F.max, "speed_sum": F.sum, "speed_weight": F.sum}
    return (
        runs(
            observations,
            ["link"],
            "second",
            same=["slow"],
            max_gap=max_gap,
            measures=measures,
        )
        .filter(col("slow") & (col("last") - col("first") >= min_seconds))
        .select(
            "link",
            timestamp_seconds("first").alias("start_time"),
            timestamp_seconds("last").alias("end_time"),
            col("readings").alias("observations"),
            col("vcount").alias("peak_vcount"),
            mean_speed().alias("mean_speed"),
        )
    )


def find_speed_outliers(
    stats: DataFrame, threshold: float = 5.0, min_rows: int = 30, min_mad: float = 0.01
) -> DataFrame:
    """Find speeds more than ``threshold`` median absolute deviations (MAD) from the link's median.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers. Links with
    too few rows or a near-zero MAD have no reliable baseline and are skipped. Rows are identified
    by ``doc_id``, or by ``time`` if the store has no ``doc_id`` column.
    """
    id_column = "doc_id" if "doc_id" in stats.columns else "time"
    valid_stats = stats.filter(isnotnull("link") & is_finite("vspeed"))
    histogram = compute_histogram(valid_stats, ["link"], "vspeed")
    medians = median(histogram, ["link"], "vspeed", "median_speed").filter(
        col("total") >= min_rows
    )
    deviation = col("vspeed") - col("median_speed")
    deviations = (
        null_safe_join(histogram, materialize(medians.drop("total"), "medians"), "link")
        .groupBy("link", "median_speed", F.abs(deviation).alias("deviation"))
        .agg(F.sum("weight").alias("weight"))
    )
    baselines = median(deviations, ["link", "median_speed"], "deviation", "mad")
    return (
        null_safe_join(
            valid_stats,
            materialize(baselines.filter(col("mad") >= min_mad), "usual"),
            "link",
        )
        .filter(F.abs(deviation) > threshold * col("mad"))
        .withColumn("score", deviation / col("mad"))
        .select(id_column, "link", "vspeed", "median_speed", "mad", "score")
    )


def compute_spillback_correlation(
    stats: DataFrame, roads: DataFrame, max_lag: int = 2, min_minutes: int = 10
) -> DataFrame:
    """Correlate each link's speed with each downstream link's, lagged by 0 to ``max_lag`` minutes.

    The join key is the junction and minute, so only connected links with data are paired.
    """
    minute_stats = materialize(
        aggregate_road_minutes(stats, roads, "from_node", "to_node"), "link-minutes"
    )
    epoch_seconds = unix_seconds("minute_start")
    downstream = minute_stats.select(
        col("link").alias("downstream"),
        col("from_node").alias("node"),
        epoch_seconds.alias("second"),
        col("speed").alias("cause"),
    )
    upstream = minute_stats.withColumn(
        "lag_minutes", explode(lit(list(range(max_lag + 1))))
    ).select(
        col("link").alias("upstream"),
        col("to_node").alias("node"),
        (epoch_seconds - col("lag_minutes") * MINUTE).alias("second"),
        "lag_minutes",
        col("speed").alias("effect"),
    )
    both_speeds_vary = (
        least(*(F.max(name) - F.min(name) for name in ("cause", "effect"))) >= 0.001
    )
    pearson = try_divide(
        covar_pop("cause", "effect"), stddev_pop("cause") * stddev_pop("effect")
    )
    return (
        upstream.join(downstream, ["node", "second"])
        .filter(col("upstream") != col("downstream"))
        .groupBy("upstream", "downstream", "lag_minutes")
        .agg(
            count("*").alias("minutes"),
            when(both_speeds_vary, pearson).alias("correlation"),
        )
        .filter(col("minutes") >= min_minutes)
    )


def fit_speed_to_density(
    stats: DataFrame, roads: DataFrame, min_points: int = 30
) -> DataFrame:
    """Fit a least-squares regression of speed on density (vehicles per lane-metre) per link."""
    lane_metres = col("length") * coalesce("number_of_lanes", lit(1))
    slope = col("covariance") / col("density_variance")
    residual_variance = col("speed_variance") - slope * col("covariance")
    return (
        get_road_observations(stats, roads, "length", "number_of_lanes")
        .withColumn("density", col("vcount") / lane_metres)
        .groupBy("link")
        .agg(
            count("*").alias("points"),
            (F.min("vcount") < F.max("vcount")).alias("densities_differ"),
            avg("density").alias("mean_density"),
            avg("speed").alias("mean_speed"),
            var_pop("density").alias("density_variance"),
            var_pop("speed").alias("speed_variance"),
            covar_pop("speed", "density").alias("covariance"),
        )
        .filter((col("points") >= min_points) & col("densities_differ"))
        .select(
            "link",
            "points",
            (col("mean_speed") - slope * col("mean_density")).alias("intercept"),
            slope.alias("slope"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
        )
    )


@job
def rolling_link_speed(
    spark: SparkSession, data_dir: str, seconds: int = MINUTE
) -> DataFrame:
    """Compute each link's rolling mean speed (one minute by default) to smooth signal cycles."""
    return compute_rolling_speed(read_table(spark, data_dir, "link_stats"), seconds)


@job
def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a link stayed below half its free-flow speed for at least a minute."""
    return find_congestion_episodes(
        *read_tables(spark, data_dir, "link_stats", "road_links")
    )


@job
def link_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored speeds that are outliers for their link."""
    return find_speed_outliers(read_table(spark, data_dir, "link_stats"))


@job
def upstream_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure where congestion spills back to upstream links, and with what lag."""
    return compute_spillback_correlation(
        *read_tables(spark, data_dir, "link_stats", "road_links")
    )


@job
def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear speed-density relationship for each link."""
    return fit_speed_to_density(
        *read_tables(spark, data_dir, "link_stats", "road_links")
    )
