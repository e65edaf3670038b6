"""Dividing work so that all cores are busy and no task holds more as the input grows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# So many readings can be sorted in about a hundred megabytes.
ROWS_PER_TASK = 500_000

# An idle core is only given a task of at least this share of a full one.
_MIN_SHARE = 1 / 32

# A key is crowded if it would take up more than this share of a full task.
_HOT_KEY_SHARE = 1 / 8

# Keys are counted in so many groups, so that the counts stay small however many keys there are.
_NUM_KEY_BUCKETS = 8192


def get_parallelism(rows: DataFrame) -> int:
    """How many tasks the session of ``rows`` can run at once."""
    return rows.sparkSession.sparkContext.defaultParallelism


def has_enough_partitions(scan: DataFrame) -> bool:
    """Whether reading files, or a micro-batch, gives every core a task. Runs no job."""
    return scan.rdd.getNumPartitions() >= get_parallelism(scan)


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Deal out the rows of a scan that would leave cores idle; a large one stays as it is.

    This pays before turning rows into text or back, which costs far more than moving them.
    """
    return (
        scan if has_enough_partitions(scan) else scan.repartition(get_parallelism(scan))
    )


def estimate_shuffle_partitions(
    rows: DataFrame, weight: float = 1, count: int | None = None
) -> int:
    """Among how many tasks to shuffle ``rows``, if each takes the memory of ``weight`` readings.

    Adaptive execution goes by compressed bytes and aims at one task per core, so it lets the sorts
    and aggregations of a task grow with the input. Runs a job unless ``count`` is given.
    """
    full_tasks = weight * (rows.count() if count is None else count) / ROWS_PER_TASK
    return math.ceil(
        max(1, full_tasks, min(get_parallelism(rows), full_tasks / _MIN_SHARE))
    )


def count_and_find_hot_keys(rows: DataFrame, *keys: str) -> tuple[int, Column]:
    """The number of rows, and a filter for those of crowded keys, from one pass over the rows.

    The filter passes a key whole or not at all. It also passes the keys that happen to be counted
    in the same group as a crowded one.
    """
    group = pmod(xxhash64(*keys), lit(_NUM_KEY_BUCKETS))
    sizes = dict(rows.groupBy(group).count().collect())
    count = sum(sizes.values())
    limit = count / _NUM_KEY_BUCKETS + _HOT_KEY_SHARE * ROWS_PER_TASK
    return count, group.isin([number for number, size in sizes.items() if size > limit])
