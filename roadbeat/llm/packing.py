"""Pack documents into fixed-length training sequences with few splits and little padding.

``split_documents`` tokenizes documents and splits them into pieces, ``pack_pieces`` assigns each
piece a sequence and an offset, and ``assemble_sequences`` concatenates the tokens.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadbeat.llm.documents import sanitize_text
from roadbeat.llm.encoders import broadcast_encoder
from roadbeat.llm.words import from_byte_buffers, lengths_to_offsets, iter_text_chunks
from roadbeat.workspace import materialize

PIECES_PER_SHARD = 65_536
FAN_IN = 16

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, tokens BINARY"
_TOKEN_TYPE = np.dtype("<u4")
# A bin is nearly full if at most this fraction of its capacity is free.
_NEARLY_FULL_SLACK_RATIO = 1 / 128
# A sequence id is bit-packed from the packing round, the shard id and the bin index in the shard.
_SHARE_SHIFT, _ROUND_SHIFT = 26, 57


def split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the
    document's tokens, and its ``tokens`` as little-endian 32-bit ids. Only the first piece can be
    shorter than ``capacity``, so the end of a long document always has a full context window.

    Special token strings are encoded as special tokens. A null or empty text yields one piece
    containing only ``end_id``. Ids may be null, duplicate rows yield duplicate pieces, other
    columns are ignored, and empty input gives empty output.
    """
    _require_positive(capacity=capacity)
    load_encoder = broadcast_encoder(
        docs.sparkSession, tokenizer_path, use_special_tokens=True
    )

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder()
        for chunk in iter_text_chunks(batches):
            yield _split_into_pieces(
                chunk["doc_id"], encoder.encode(chunk["text"]), capacity, end_id
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(split_partition, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype(_TOKEN_TYPE),
        np.cumsum(doc_lengths - 1),
        end_id,
    )
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    byte_offsets = lengths_to_offsets(length) * _TOKEN_TYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "tokens": from_byte_buffers(
                byte_offsets, tokens.view(np.uint8), pa.binary()
            ),
        }
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the bin and offset of each item under best-fit bin packing.

    Open bins are indexed by free space. A bitmask tracks which amounts of free space are available,
    so the tightest fit is the lowest set bit at or above the item's length.
    """
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    bin_ids = []
    offsets = []
    free_space_mask = 0
    num_bins = 0
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            bins_by_free_space[free_space - length].append(bin_id)
            free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    pieces_per_share: int = PIECES_PER_SHARD,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` by bin packing on its token ``length``.

    Pieces are hash-partitioned into shards of about ``pieces_per_share`` rows, so all shards have
    a similar length distribution. Each shard is packed by best-fit decreasing, and its nearly full
    bins are final. The underfull bins of every ``fan_in`` shards become the items of the next
    round, in a tree reduction that ends with a single shard. Each shard carries over its emptiest
    bins first, and only as many as keep the next shard within the same size. The rest are final:
    best fit leaves at most one bin per shard half empty, so few of them could still be merged.

    Every row is returned once with all its columns; existing ``sequence_id`` and ``offset``
    columns are replaced. Ties on length are broken by the hash of ``key``, so placement of rows
    with distinct keys is independent of the input partitioning. Rows with a duplicate or null key
    are salted by row position to avoid skew. Rows whose length is null or outside 1 to
    ``capacity`` get a null placement. Empty input gives empty output.
    """
    _require_positive(capacity=capacity, pieces_per_share=pieces_per_share)
    if fan_in < 2 or pieces_per_share > 1 << (_SHARE_SHIFT - 1):
        raise ValueError(
            "fan_in must be 2 or more, and a share small enough for one task."
        )
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        xxhash64(*key).alias("item"),
        monotonically_increasing_id().alias("position"),
    )
    keyed = materialize(keyed, "pieces")
    has_valid_length = col("length").between(1, capacity).eqNullSafe(True)
    num_shards = max(math.ceil(keyed.count() / pieces_per_share), 1)

    duplicate_keys = keyed.groupBy("item").count().filter("count > 1")
    salted_hash = xxhash64("item", when(isnotnull("count"), col("position")))
    items = (
        keyed.filter(has_valid_length)
        .join(materialize(duplicate_keys, "repeated-pieces"), "item", "left")
        .select(
            "row", "length", "item", pmod(salted_hash, lit(num_shards)).alias("share")
        )
    )
    packed = _pack_shards(
        items, num_shards, 0, capacity, max(pieces_per_share // fan_in, 1), fan_in
    )
    result = packed.unionByName(
        keyed.filter(~has_valid_length), allowMissingColumns=True
    )
    return result.select("row.*", "sequence_id", "offset")


def _pack_shards(
    items: DataFrame,
    num_shards: int,
    round_index: int,
    capacity: int,
    max_carryover: int,
    fan_in: int,
) -> DataFrame:
    """Pack each shard (the ``share`` column), then recursively merge the underfull bins."""
    carryover_limit = max_carryover if num_shards > 1 else 0

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = shard["length"].to_numpy()
        bin_ids, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
        free_space = capacity - np.bincount(bin_ids, lengths)
        underfull = free_space > capacity * _NEARLY_FULL_SLACK_RATIO
        underfull[np.argsort(-free_space, kind="stable")[carryover_limit:]] = False
        base_id = (
            round_index << _ROUND_SHIFT | shard["share"][0].as_py() << _SHARE_SHIFT
        )
        placements = {
            "sequence_id": base_id + bin_ids,
            "offset": offsets,
            "underfull": underfull[bin_ids],
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | placements)

    placement_schema = StructType.fromDDL(
        "sequence_id BIGINT, offset BIGINT, underfull BOOLEAN"
    )
    schema = StructType([*items.schema, *placement_schema])
    packed = items.groupBy("share").applyInArrow(pack_shard, schema)
    if num_shards == 1:
        return packed
    packed = materialize(packed, "packed")
    carryover = packed.filter("underfull")
    bins = carryover.groupBy(
        floor(col("share") / fan_in).alias("share"), col("sequence_id").alias("item")
    ).agg(F.sum("length").alias("length"))
    merged = _pack_shards(
        bins,
        math.ceil(num_shards / fan_in),
        round_index + 1,
        capacity,
        max_carryover,
        fan_in,
    )
    bin_mapping = merged.select("item", "sequence_id", "offset").toDF(
        "sequence_id", "into", "shift"
    )
    remapped = carryover.join(bin_mapping, "sequence_id").withColumns(
        {"sequence_id": col("into"), "offset": col("offset") + col("shift")}
    )
    return packed.filter("NOT underfull").unionByName(remapped.drop("into", "shift"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``tokens``, ``length`` and ``spans``.

    The spans list the ``offset``, ``length``, ``doc_id`` and ``piece`` of each part in order, for
    masking attention between documents. Pieces with a null ``sequence_id`` are dropped.
    """
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "tokens"))
    )

    def append_tokens(acc: Column, part: Column) -> Column:
        return concat(acc, part["tokens"])

    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("parts", lit(b""), append_tokens).alias("tokens"),
            "length",
            transform("parts", lambda part: part.dropFields("tokens")).alias("spans"),
        )
    )


def _require_positive(**settings: int) -> None:
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be positive, got {value}.")
