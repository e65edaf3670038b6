"""Single-pass summaries of the raw store, using bounded memory per link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import is_valid_reading
from roadbeat.functions.times import utc_date
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.sources.tables import read_table

# A sketch of 2**14 hashes is exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def estimate_distinct_vehicles(raw: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts per link and day, per link, and overall.

    Theta sketches are built once per link and day, then merged for the higher rollup levels.
    A sketch keeps the smallest hashes, so row order and duplicates do not affect it.
    """
    level = (
        when(isnull("link"), "total")
        .when(isnull("event_date"), "link")
        .otherwise("day")
    )
    # Hash the name first because the sketch ignores empty strings.
    name_sketch = theta_sketch_agg(xxhash64("name"), _SKETCH_BITS)
    return (
        filter_valid_event_time(raw.filter(isnotnull("name") & isnotnull("link")))
        .groupBy("link", utc_date("event_time").alias("event_date"))
        .agg(count("*").alias("rows"), name_sketch.alias("names"))
        .rollup("link", "event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("names", _SKETCH_BITS)).alias(
                "vehicles"
            ),
        )
        .select(level.alias("level"), "link", "event_date", "row_count", "vehicles")
    )


def estimate_speed_percentiles(raw: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of valid speeds on each link."""
    percentiles = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    estimates = percentile_approx(
        "speed", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        raw.filter(isnotnull("link") & is_valid_reading("speed"))
        .groupBy("link")
        .agg(
            count("*").alias("readings"),
            F.max("speed").alias("max_speed"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def find_frequent_links(raw: DataFrame, min_share: float) -> DataFrame:
    """Return the links with at least ``min_share`` of all positions.

    Each task shuffles one counter per link, which costs about as much as a frequent-items sketch
    would, so ``estimate`` holds the exact count.
    """
    counts = (
        raw.filter(isnotnull("link")).groupBy("link").agg(count("*").alias("estimate"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimate")).scalar()
    ).filter(col("estimate") / col("total_rows") >= min_share)


@job
def approx_link_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per link and day, per link, and network-wide."""
    return estimate_distinct_vehicles(read_table(spark, data_dir, "raw_positions"))


@job
def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-link speed percentiles used in speed limit reviews."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "raw_positions"))


@job
def heavy_links(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the feed's hot keys: links that account for a large share of all positions."""
    return find_frequent_links(read_table(spark, data_dir, "raw_positions"), min_share)
