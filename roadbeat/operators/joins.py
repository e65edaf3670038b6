"""Many-to-one joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on identically named key columns using null-safe equality.

    Spark broadcasts the lookup table if it is below the session's broadcast threshold. Otherwise
    it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions. AQE skips
    the split if an adjacent aggregation or window reuses the join's partitioning, which is common
    with plain equality. Null-safe equality hashes differently, so skew join optimization remains
    available wherever this join is used.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
