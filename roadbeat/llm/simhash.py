"""Near-duplicate document detection using SimHash and pivot-based filtering.

Each distinct fingerprint gets a row of Hamming distances to fixed reference fingerprints (pivots).
By the triangle inequality, the largest difference between two rows is a lower bound on the distance
between their fingerprints. This prunes nearly all pairs; the remaining candidates are verified.

No task processes the whole table. Two fingerprints that differ in at most ``d`` bits agree on one
of any ``d + 1`` disjoint bit masks, so the table is bucketed by such masks. Oversized buckets are
split again on the bits that vary among their members. Bucketing introduces no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadbeat.llm.components import find_local_roots, with_component_ids
from roadbeat.llm.documents import document_key, exclude_documents
from roadbeat.operators.joins import null_safe_join
from roadbeat.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PIVOT_COUNT = 32
MAX_BUCKET_SIZE = 1024

_SHINGLE_BATCH_SIZE = 65_536
_MEMBER_BATCH_SIZE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    if not width:
        return 0
    shingle_count = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        batch_words = words[start : start + _SHINGLE_BATCH_SIZE + width - 1]
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(width)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and group ``root``.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest id
    in a document's connected component. Null and blank texts have fingerprint zero and are linked
    like any other. Duplicate rows are preserved, and null ids are ignored when taking the minimum.
    Texts are hashed in full regardless of length, and empty input gives empty output.
    """

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "node": pa.array(values, pa.int64())}
            )

    texts = docs.select(
        document_key(docs).alias("key"), col("text").cast("binary").alias("text")
    )
    schema = texts.select("key", lit(None).cast("long").alias("node")).schema
    fingerprints = materialize(
        texts.mapInArrow(compute_fingerprints, schema), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("id")), "distinct"
    )
    links = find_fingerprint_links(nodes.select("node"), max_distance, max_bucket)
    return null_safe_join(
        fingerprints, with_component_ids(nodes, links), "node"
    ).select(
        "key.doc_id", "key", col("node").alias("fingerprint"), "component_id", "root"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    If several rows in a group have that id, only one is kept. Null ids sort last. Documents are
    not grouped just because they share an id.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = materialize(groups.groupBy("key", "root").count(), "groups")
    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("kept")
    with_canonical_key = null_safe_join(
        key_counts, key_counts.groupBy("root").agg(canonical_key), "root"
    )
    duplicates = materialize(
        with_canonical_key.filter("key <> kept OR count > 1"), "surplus"
    )
    repeated_canonical_keys = materialize(
        duplicates.filter("key = kept").select("key"), "repeated"
    )
    canonical_copies = docs.join(
        repeated_canonical_keys,
        document_key(docs) == repeated_canonical_keys["key"],
        "left_semi",
    )
    unique_docs = exclude_documents(docs, duplicates.select("key"))
    return unique_docs.unionByName(canonical_copies.dropDuplicates(["doc_id", "text"]))


def find_fingerprint_links(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges ``a``-``b`` that transitively connect distinct nodes within ``max_distance``."""
    if max_bucket < 2**max_distance:
        raise ValueError(
            "Buckets cannot be divided below 2 ** max_distance fingerprints."
        )
    all_bits = nodes.sparkSession.range(1).select(lit(-1).cast("long").alias("varying"))
    masks = all_bits.select(
        _split_into_bit_masks(col("varying"), max_distance + 1)
    ).first()[0]
    pending = _split_buckets(nodes.withColumns({"bucket": lit(0), "masks": lit(masks)}))
    varying_bits = bit_or("node").bitwiseXOR(bit_and("node"))
    final_assignments = []
    while True:
        bucket_stats = pending.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(col("size") > max_bucket).select(
            "bucket",
            _split_into_bit_masks(col("varying"), max_distance + 1).alias("masks"),
        )
        oversized = materialize(oversized, "crowded")
        final_assignments.append(
            null_safe_join(pending, oversized, "bucket", "left_anti")
        )
        if oversized.isEmpty():
            break
        pending = materialize(
            _split_buckets(null_safe_join(pending, oversized, "bucket")), "buckets"
        )
    members = collect_list("node").alias("members")
    buckets = reduce(DataFrame.union, final_assignments).groupBy("bucket").agg(members)
    find_links = partial(_link_within_buckets, max_distance=max_distance)
    return buckets.filter("size(members) > 1").mapInArrow(
        find_links, "a BIGINT, b BIGINT"
    )


def _split_into_bit_masks(bits: Column, mask_count: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``mask_count`` disjoint masks."""
    single_bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(
            set_bits, lambda _, index: index % mask_count == mask_index
        )
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(mask_count - 1)), build_mask)


def _split_buckets(members: DataFrame) -> DataFrame:
    exploded = members.select("node", "bucket", explode("masks").alias("mask"))
    masked_bits = col("node").bitwiseAND(col("mask"))
    return exploded.select(
        "node", xxhash64("bucket", "mask", masked_bits).alias("bucket")
    )


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(HASH_SEED).integers(
        0, 2**64, PIVOT_COUNT, dtype=np.uint64
    )
    for batch in batches:
        members = batch["members"]
        chunk_ids = members.offsets.to_numpy()[:-1] // _MEMBER_BATCH_SIZE
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for buckets in (
            members[start:end]
            for start, end in zip(chunk_starts, [*chunk_starts[1:], len(members)])
        ):
            fingerprints = buckets.flatten().to_numpy().view(np.uint64)
            bucket_ids = np.repeat(
                np.arange(len(buckets)), buckets.value_lengths().to_numpy()
            )
            nodes, roots = find_local_roots(
                *_find_close_pairs(fingerprints, bucket_ids, pivots, max_distance)
            )
            a = nodes[nodes != roots]
            b = roots[nodes != roots]
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that transitively connect each bucket's fingerprints within ``max_distance``.

    Rows are sorted by bucket and distance to the first pivot. Each row is compared with subsequent
    rows only until that distance alone rules out a match.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)
    sort_keys = bucket_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    rows, offset = np.arange(len(fingerprints)), 1
    a = b = fingerprints[:0]
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        left = fingerprints[candidates]
        right = fingerprints[candidates + offset]
        is_match = np.bitwise_count(left ^ right) <= max_distance
        a = np.concatenate([a, left[is_match]])
        b = np.concatenate([b, right[is_match]])
        if len(a) > 4 * len(fingerprints):
            a, b = find_local_roots(a, b)
        offset += 1
    return a, b
