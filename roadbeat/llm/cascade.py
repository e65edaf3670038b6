"""Exact set membership over a known key universe, using a Bloom filter cascade.

The first filter holds the member keys. The second holds the first filter's false positives from
the universe, the third holds the members that pass the second, and so on until a filter has no
false positives. A key is a member if it passes an odd number of consecutive filters.

The cascade takes a few dozen bits per member and grows only logarithmically with the size of the
universe. Results may be incorrect for keys outside the universe.

Keys are hashed in the JVM and probes are vectorized, so keys are never converted to Python objects.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, pmod, transform, xxhash64

from roadbeat.llm.bloom import BloomShape, build_bloom_filter
from roadbeat.llm.words import lengths_to_offsets
from roadbeat.workspace import materialize

# Cascades are broadcast. This many member keys keeps each one under roughly 100 MB.
KEYS_PER_CASCADE = 10_000_000

_MAX_ERROR_RATE = 1 / 16

Level = tuple[int, int, np.ndarray]


def filter_keys_by_list(
    df: DataFrame, members: DataFrame, keys_per_cascade: int = KEYS_PER_CASCADE
) -> DataFrame:
    """Filter each row's ``keys`` array to the values in the ``key`` column of ``members``.

    ``members`` can be any size: keys are hash-partitioned into shards of about ``keys_per_cascade``
    members. Each shard gets its own cascade and pass, so no task needs more than one cascade.
    """
    members = materialize(members.select("key").distinct(), "listed")
    num_shards = max(math.ceil(members.count() / keys_per_cascade), 1)

    def filter_shard(df: DataFrame, shard: int) -> DataFrame:
        def in_shard(key: Column) -> Column:
            return pmod(xxhash64(key), lit(num_shards)) == shard

        other_keys = F.filter("keys", lambda key: ~in_shard(key))
        split = df.withColumns(
            {"keys": F.filter("keys", in_shard), "other_keys": other_keys}
        )
        universe = split.select(explode("keys").alias("key"))
        filtered = apply_cascade(
            split, build_cascade(members.filter(in_shard(col("key"))), universe)
        )
        return filtered.withColumn("keys", concat("keys", "other_keys")).drop(
            "other_keys"
        )

    for shard in range(1, num_shards):
        df = materialize(filter_shard(df, shard), "sifted")
    return filter_shard(df, 0)


def build_cascade(members: DataFrame, universe: DataFrame) -> list[Level]:
    """Build a cascade from two DataFrames of non-null ``key`` strings. Duplicates are allowed.

    The universe is scanned twice but never shuffled; only the first filter's false positives are.
    """
    included = materialize(members.select("key").distinct(), "cascade")
    excluded = universe.select("key")
    levels: list[Level] = []
    included_count = included.count()
    excluded_count = excluded.count()
    while included_count:
        # Allowing about as many false positives as inserted keys minimizes the total cascade size.
        error_rate = min(included_count / max(excluded_count, 1) / 2, _MAX_ERROR_RATE)
        shape = BloomShape.for_error_rate(included_count, error_rate)
        depth = len(levels)
        bits = build_bloom_filter(
            _with_key_hash(included, depth).drop("key"), _get_batch_hashes, shape
        )
        levels.append((shape.log_bits, shape.probes, bits))
        false_positives = _filter_by_level(excluded, levels[-1], depth).distinct()
        if depth == 0:
            false_positives = false_positives.join(included, "key", "left_anti")
        excluded = included
        excluded_count = included_count
        included = materialize(false_positives, "cascade")
        included_count = included.count()
    return levels


def apply_cascade(df: DataFrame, cascade: list[Level]) -> DataFrame:
    """Filter each row's ``keys`` array to the cascade's members, without a join."""
    broadcast_levels = df.sparkSession.sparkContext.broadcast(cascade)
    num_columns = len(df.columns)

    def hash_keys(depth: int) -> Column:
        return transform("keys", lambda key: _hash_key(key, depth)).alias(
            f"_hashes_{depth}"
        )

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_lists = batch["keys"]
            keys = batch["keys"].flatten()
            candidates = np.arange(len(keys))
            is_member = np.zeros(len(keys), bool)
            for depth, level in enumerate(broadcast_levels.value):
                candidates = candidates[
                    _probe(
                        _to_uint64(batch[num_columns + depth].flatten())[candidates],
                        level,
                    )
                ]
                is_member[candidates] = depth % 2 == 0
            offsets = lengths_to_offsets(is_member)[
                lengths_to_offsets(key_lists.value_lengths().to_numpy())
            ]
            filtered_keys = type(key_lists).from_arrays(
                offsets, keys.filter(pa.array(is_member)), key_lists.type
            )
            output = batch.select(range(num_columns))
            yield output.set_column(
                output.schema.get_field_index("keys"), "keys", filtered_keys
            )

    return df.select("*", *map(hash_keys, range(len(cascade)))).mapInArrow(
        filter_batches, df.schema
    )


def _hash_key(key: Column, depth: int) -> Column:
    """Hash a key salted with the level's depth, so collisions do not persist across levels."""
    return xxhash64(lit(depth), key)


def _with_key_hash(keys: DataFrame, depth: int) -> DataFrame:
    return keys.select("key", _hash_key(col("key"), depth).alias("hash"))


def _to_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _get_batch_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return _to_uint64(batch["hash"])


def _probe(hashes: np.ndarray, level: Level) -> np.ndarray:
    log_bits, probes, bits = level
    return BloomShape(log_bits, probes).passing(bits, hashes)


def _filter_by_level(keys: DataFrame, level: Level, depth: int) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def probe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["key"]).take(
                _probe(_get_batch_hashes(batch), broadcast_level.value)
            )

    return _with_key_hash(keys, depth).mapInArrow(probe_batches, "key STRING")
