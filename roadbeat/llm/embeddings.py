"""Near-duplicate embedding detection using spherical-cap filters and exact verification.

Identical vectors are deduplicated first, and the rest are joined on the filters they pass. A large
cluster of near duplicates shares many filters, so enumerating its pairs per filter is too costly.
Instead, vectors are packed into tiles of bounded size, keyed by the most populated nearby filter,
and the tiles are joined. Two tiles that share a filter are compared with one matrix product, which
emits only link counts and a spanning forest. Each vector pair belongs to exactly one tile pair, so
no link is counted twice. Filters cannot separate the members of a dense topic cluster, so each
vector in one is still fetched once per tile of that cluster.

Vectors are by far the widest column, so they are shuffled as little as possible. Identical vectors
are detected by a 128-bit digest, and tile pairs that share a filter only by chance are pruned with
sign sketches before any vector is fetched.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from roadbeat.llm import sign_sketches
from roadbeat.llm.cap_filters import ProductCodes
from roadbeat.llm.components import find_local_roots, with_component_ids
from roadbeat.operators.joins import null_safe_join
from roadbeat.workspace import materialize

MIN_COSINE = 0.9
MISS_RATE = 1e-4

# Target number of values per tile, and the minimum and maximum number of vectors per tile.
_VALUES_PER_TILE = 2**16
_TILE_SIZE_BOUNDS = (256, 1024)
# When both tiles exceed this size, a matrix product is cheaper than comparing all sketch pairs.
_MAX_SKETCHES_COMPARED = 32
_LINK_BATCH_SIZE = 1_000_000
_FILTER_HITS_PER_SHARD = 500_000
# Additional miss rate allowed for the sketches, as a fraction of the filters' miss rate.
_SKETCH_MISS_FRACTION = 0.01


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    tile_size: int | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``min_cosine``. There are no false positives. A pair exactly at the threshold is missed
    with a probability of about ``miss_rate``, and closer pairs far less often. ``component_id`` is
    the smallest id in the row's connected component, and a row is kept if that is its own id. Other
    columns are ignored regardless of their names, and empty input produces empty output.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links.
    Vectors of different dimensions are never linked. Duplicate rows count as separate vectors. A
    null id is never the smallest and is never kept. By default, ``tile_size`` is derived from the
    vector dimension.
    """
    vector = col("embedding")
    max_abs = greatest(array_max(vector), -array_min(vector))
    # array_contains returns null rather than false if there is a null element and no NaN.
    is_complete = ~array_contains(vector, math.nan)
    is_valid = coalesce(is_complete & (max_abs > 0) & (max_abs < math.inf), lit(False))
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    rows = embeddings.select("vec_id", "embedding", digest.alias("digest"))
    distinct = (
        rows.filter(is_valid)
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first(vector).alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    distinct = materialize(distinct, "vectors")

    count, max_dim = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    codes = ProductCodes.for_corpus(count, max_dim or 1, min_cosine, miss_rate)
    tile_size = tile_size or int(
        np.clip(_VALUES_PER_TILE // (max_dim or 1), *_TILE_SIZE_BOUNDS)
    )
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    shared_filters = _find_shared_filters(distinct, codes, count)
    placed = _assign_tiles(distinct, shared_filters, tile_size)
    bits = sign_sketches.compute_max_hamming_distance(
        min_cosine, miss_rate * _SKETCH_MISS_FRACTION
    )
    pairs = _with_members(
        _find_candidate_tile_pairs(placed, shared_filters, bits), placed, distinct
    )
    links = materialize(
        pairs.mapInArrow(verify, "a BIGINT, b BIGINT, links BIGINT"), "verified"
    )

    degrees = links.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = with_component_ids(
        distinct.select("node", "id"), links.filter("a <> b")
    )
    annotated = distinct.join(components.drop("id"), "node").join(
        degrees, "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    valid_rows = null_safe_join(rows.filter(is_valid), annotated, "digest").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = rows.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return valid_rows.union(invalid_rows).withColumn("kept", is_representative)


def _to_unit_vectors(values: np.ndarray, count: int) -> np.ndarray:
    """Reshape concatenated vectors of equal dimension into L2-normalised rows."""
    matrix = values.reshape(count, -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the nodes and unit vectors of each batch, grouped by vector dimension."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(pa.array(dimensions == dimension))
            values = group["embedding"].flatten().to_numpy()
            yield group["node"].to_numpy(), _to_unit_vectors(values, len(group))


def _find_shared_filters(
    distinct: DataFrame, codes: ProductCodes, n_vectors: int
) -> DataFrame:
    """Pair each ``node`` with each ``filter`` it shares with others. A pair may appear twice.

    Nearly all filters match at most one vector. Hits are therefore shuffled as arrays into shards
    of bounded size, and only those that collide with another hit are expanded into rows.
    """
    n_shards = max(
        math.ceil(n_vectors * codes.filters_per_vector / _FILTER_HITS_PER_SHARD), 1
    )

    def compute_filter_hits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, vectors in _group_by_dimension(batches):
            hits = _shard_filter_hits(nodes, *codes.passed_filters(vectors), n_shards)
            yield hits.append_column(
                "dimensions", pa.repeat(np.int32(vectors.shape[1]), len(hits))
            )

    def find_collisions(shard: pa.Table) -> pa.Table:
        nodes, numbers = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("nodes", "numbers")
        )
        order = np.argsort(numbers)
        matches = order[_has_adjacent_duplicate(numbers[order])]
        dims = pa.repeat(shard["dimensions"][0], len(matches))
        return pa.table(
            {"node": nodes[matches], "dimensions": dims, "number": numbers[matches]}
        )

    schema = "share BIGINT, nodes ARRAY<BIGINT>, numbers ARRAY<BIGINT>, dimensions INT"
    filter_hits = distinct.select("node", "embedding").mapInArrow(
        compute_filter_hits, schema
    )
    collisions = filter_hits.groupBy("dimensions", "share").applyInArrow(
        find_collisions, "node BIGINT, dimensions INT, number BIGINT"
    )
    shared_filters = collisions.select(
        "node", xxhash64("dimensions", "number").alias("filter")
    )
    return materialize(shared_filters, "shared-filters")


def _shard_filter_hits(
    nodes: np.ndarray, rows: np.ndarray, numbers: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Group one batch's hits, ``nodes[rows]`` and their filter ``numbers``, by shard (``share``).

    Only a filter's first hit goes to its shard, so a hot filter does not cause skew. All hits of
    filters that repeat within the batch go to a batch-specific shard with a negative id.
    """
    order = np.lexsort((numbers, numbers % n_shards))
    rows, numbers = rows[order], numbers[order]
    first_hits = np.flatnonzero(np.diff(numbers, prepend=-1))
    shard_ids, starts = np.unique(numbers[first_hits] % n_shards, return_index=True)
    hit_indices = np.concatenate(
        [first_hits, np.flatnonzero(_has_adjacent_duplicate(numbers))]
    )
    offsets = pa.array([*starts, len(first_hits), len(hit_indices)], pa.int32())
    return pa.record_batch(
        {
            "share": np.append(shard_ids, ~nodes[0]),
            "nodes": pa.ListArray.from_arrays(offsets, nodes[rows[hit_indices]]),
            "numbers": pa.ListArray.from_arrays(offsets, numbers[hit_indices]),
        }
    )


def _has_adjacent_duplicate(numbers: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal an adjacent value. Values must be non-negative."""
    return (np.diff(numbers, prepend=-1) == 0) | (np.diff(numbers, append=-1) == 0)


def _assign_home_filters(shared_filters: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``home`` filter, which nearly all nodes of its cluster share.

    Each node starts with the most populated filter it passes. A loose cluster has hundreds of
    these, whose small tiles would all be paired. So each node is reassigned, twice, to the most
    populated initial home of any node that passes its current home filter. The assignment affects
    only the cost of the comparisons.
    """
    # The fractional part breaks ties between equally populated filters consistently across nodes.
    size = F.count("*") + pmod("filter", lit(2**20)) / 2**20
    sizes = materialize(
        shared_filters.groupBy("filter").agg(size.alias("crowd")), "crowds"
    )
    top_filter = max_by("filter", "crowd").alias("home"), F.max("crowd").alias("crowd")
    initial_homes = (
        null_safe_join(shared_filters, sizes, "filter").groupBy("node").agg(*top_filter)
    )
    initial_homes = materialize(initial_homes, "starts")
    by_filter = shared_filters.join(initial_homes, "node").groupBy("filter")
    parents = materialize(
        by_filter.agg(max_by("home", "crowd")).toDF("home", "above"), "steps"
    )
    homes = initial_homes
    for _ in range(2):
        homes = null_safe_join(homes, parents, "home").select(
            "node", col("above").alias("home")
        )
    return materialize(homes, "homes")


def _assign_tiles(
    distinct: DataFrame, shared_filters: DataFrame, tile_size: int
) -> DataFrame:
    """Return the ``tile`` and ``sketch`` of each ``node`` that shares a filter."""

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, vectors in _group_by_dimension(batches):
            words = sign_sketches.sketch(vectors)
            offsets = pa.array(
                np.arange(len(nodes) + 1) * sign_sketches.SKETCH_WORDS, pa.int32()
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "sketch": pa.ListArray.from_arrays(offsets, words.ravel()),
                }
            )

    homes = _assign_home_filters(shared_filters)
    tile_counts = homes.groupBy("home").agg(
        ceil(F.count("*") / tile_size).alias("parts")
    )
    tile = xxhash64("home", pmod(xxhash64("node"), "parts")).alias("tile")
    sketches = distinct.select("node", "embedding").mapInArrow(
        compute_sketches, "node BIGINT, sketch ARRAY<BIGINT>"
    )
    assignments = null_safe_join(homes, tile_counts, "home").select("node", tile)
    return materialize(assignments.join(sketches, "node"), "placed")


def _find_candidate_tile_pairs(
    placed: DataFrame, shared_filters: DataFrame, bits: int
) -> DataFrame:
    """Return the (``tile``, ``other``) pairs that share a filter and have similar sketches.

    Sketches are similar if their Hamming distance is within ``bits``. Two large tiles only need to
    share a filter. A tile with multiple members is also paired with null, for self-comparison.
    """
    tile_hits = shared_filters.join(placed, "node").select("filter", "tile").distinct()
    collisions = null_safe_join(
        tile_hits, tile_hits.withColumnRenamed("tile", "other"), "filter"
    )
    pairs = collisions.filter("tile < other").select("tile", "other").distinct()
    tiles = placed.groupBy("tile").agg(collect_list("sketch").alias("left"))
    tiles = materialize(tiles, "sketches")
    sketches = null_safe_join(
        null_safe_join(pairs, tiles, "tile"), tiles.toDF("other", "right"), "other"
    )
    are_large = least(F.size("left"), F.size("right")) > _MAX_SKETCHES_COMPARED
    cross_pairs = sketches.filter(
        are_large | sign_sketches.any_within_hamming_distance("left", "right", bits)
    )
    self_pairs = tiles.filter(F.size("left") > 1).select("tile", lit(None))
    return materialize(
        cross_pairs.select("tile", "other").union(self_pairs), "tile-pairs"
    )


def _with_members(
    pairs: DataFrame, placed: DataFrame, distinct: DataFrame
) -> DataFrame:
    """Return each tile pair's ``left`` and ``right`` members; ``right`` is null for self-pairs."""
    paired_tiles = pairs.select(
        explode(array("tile", "other")).alias("tile")
    ).distinct()
    candidates = placed.select("node", "tile").join(paired_tiles, "tile", "left_semi")
    members = collect_list(struct("node", "copies", "embedding")).alias("left")
    tiles = (
        materialize(candidates, "wanted")
        .join(distinct, "node")
        .groupBy("tile")
        .agg(members)
    )
    tiles = materialize(tiles, "tiles")
    with_left = null_safe_join(pairs.filter("other IS NOT NULL"), tiles, "tile")
    cross_pairs = null_safe_join(
        with_left, tiles.toDF("other", "right"), "other"
    ).select("left", "right")
    self_pairs = tiles.filter(F.size("left") > 1).select("left")
    return cross_pairs.unionByName(self_pairs, allowMissingColumns=True)


def _iter_tile_members(
    tiles: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray] | None]:
    """Yield each tile's nodes, copy counts and unit vectors, or None for a null or empty tile."""
    nodes, copies, vectors = tiles.flatten().flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    values = vectors.flatten().to_numpy()
    value_offsets = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy())])
    start = 0
    for count in tiles.value_lengths().fill_null(0).to_pylist():
        end = start + count
        tile_values = values[value_offsets[start] : value_offsets[end]]
        yield (
            (nodes[start:end], copies[start:end], _to_unit_vectors(tile_values, count))
            if count
            else None
        )
        start = end


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs by exact cosine similarity.

    Each output row holds a node ``a``, a node ``b`` in the same component, and a partial count of
    the ``links`` of ``a``.
    """
    for batch in batches:
        buffer, n_buffered = [], 0
        for left, right in zip(
            _iter_tile_members(batch["left"]), _iter_tile_members(batch["right"])
        ):
            (nodes, copies, vectors), (other_nodes, other_copies, other_vectors) = (
                left,
                right or left,
            )
            close = vectors @ other_vectors.T >= min_cosine
            close = close if right else np.triu(close, 1)
            if close.any():
                i, j = _find_spanning_links(close)
                counts = np.concatenate([close @ other_copies, copies @ close])
                endpoints = np.concatenate([nodes, other_nodes])[counts > 0]
                buffer.append((nodes[i], other_nodes[j], endpoints, counts[counts > 0]))
                n_buffered += len(i)
            if n_buffered >= _LINK_BATCH_SIZE:
                yield _summarise_links(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _summarise_links(buffer)


def _find_spanning_links(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of enough links to preserve the connectivity of ``close``.

    Every row and column keeps its first link. Any other link is dropped if its row and its column's
    first row have the same first column, because those three links already connect its endpoints.
    """
    rows, columns = map(np.arange, close.shape)
    first_column = close.argmax(axis=1)
    first_row = close.argmax(axis=0)
    keep_mask = first_column[:, None] != first_column[first_row]
    keep_mask[rows, first_column] = keep_mask[first_row, columns] = True
    return np.nonzero(close & keep_mask)


def _summarise_links(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, endpoints, counts = map(np.concatenate, zip(*buffer))
    nodes, roots = find_local_roots(a, b)
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, np.searchsorted(nodes, endpoints), counts)
    return pa.record_batch({"a": nodes, "b": roots, "links": link_counts})
