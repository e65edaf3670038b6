"""Token alignment between two tokenizers, A and B, applied to the same text.

Two tokens are linked if their byte spans overlap, and a group is a connected component of links: a
minimal span between boundaries shared by both tokenizers. Groups are used to transfer losses or
probabilities between two models' tokens. Corpus-wide link counts map one vocabulary to the other.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from roadbeat.llm.documents import sanitize_text
from roadbeat.llm.encoders import Encoder, broadcast_encoder
from roadbeat.llm.words import (
    to_list_array,
    chunk_ranges,
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    iter_text_chunks,
)
from roadbeat.workspace import materialize

MAX_BROADCAST_PAIRS = 4_000_000

_ALIGNMENT_SCHEMA = (
    "doc_id BIGINT, a_ids ARRAY<INT>, b_ids ARRAY<INT>, a_groups ARRAY<INT>, b_groups ARRAY<INT>, "
    "notation STRING, links MAP<BIGINT, INT>"
)
# A pair of ids is packed into one integer, with the B id in this many low bits.
_ID_BITS = 20
# Texts are aligned in chunks small enough for the working arrays to fit in the CPU cache.
_ALIGNMENT_CHUNK_BYTES = 128 * 1024
# Separator after an id in the notation: within a side, after side A, after a group, at the end.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class _Tokens:
    """Flattened tokens for a batch of texts; text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "_Tokens":
        """Keep the tokens of the texts selected by ``text_mask``; the other texts become empty."""
        if text_mask.all():
            return self
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return _Tokens(
            self.ids[token_mask],
            self.widths[token_mask],
            lengths_to_offsets(counts * text_mask),
        )


def _compute_token_widths(
    ids: pa.ListArray, encoder: Encoder, texts: pa.Array
) -> tuple[_Tokens, np.ndarray]:
    """Return the tokens with their byte widths, and a mask of the texts that round-trip exactly."""
    flat_ids = ids.flatten()
    bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
    offsets, data = to_byte_buffers(encoder.token_bytes.take(flat_ids))
    is_exact = pc.equal(
        from_byte_buffers(offsets[bounds], data, pa.binary()), texts.cast(pa.binary())
    )
    return _Tokens(flat_ids.to_numpy(), np.diff(offsets), bounds), is_exact.to_numpy(
        False
    )


def find_rightmost_overlaps(widths: np.ndarray, other_widths: np.ndarray) -> np.ndarray:
    """For each token, return the index of the other side's token that covers its last byte."""
    end_flags = np.zeros(other_widths.sum() + 1, np.int32)
    end_flags[np.cumsum(other_widths)] = 1
    return np.cumsum(end_flags, dtype=np.int32)[np.cumsum(widths) - 1].astype(np.intp)


def label_groups(
    a_to_b: np.ndarray, b_to_a: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a zero-based group id to each A and B token using pointer jumping.

    Following the rightmost overlaps leads to the last two tokens of the group, which point to each
    other. The one on side A becomes the root and points to itself. Each iteration replaces every
    pointer with its successor's, so a group of n tokens takes about log2(n) iterations.
    """
    a_count = len(a_to_b)
    roots = np.flatnonzero(b_to_a[a_to_b] == np.arange(a_count))
    successor = np.concatenate([a_to_b + a_count, b_to_a])
    successor[roots] = roots
    while not np.array_equal(next_successor := successor[successor], successor):
        successor = next_successor
    root_labels = np.empty(a_count, np.int32)
    root_labels[roots] = np.arange(len(roots))
    groups = root_labels[successor]
    return groups[:a_count], groups[a_count:]


class _Aligner:
    """Aligns batches of texts for one pair of tokenizers."""

    def __init__(self, a: Encoder, b: Encoder):
        self._a, self._b = a, b
        self._id_count = max(len(a.token_bytes), len(b.token_bytes))
        if self._id_count > 1 << _ID_BITS:
            raise ValueError(f"A vocabulary can have at most {1 << _ID_BITS} tokens.")
        ids = range(self._id_count)
        self._written = pa.array(
            [f"{token_id}{sep}" for sep in _SEPARATORS for token_id in ids]
        )

    def align(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = docs["text"]
        a_ids = self._a.encode(texts)
        b_ids = self._b.encode(texts)
        for row_slice in chunk_ranges(texts, _ALIGNMENT_CHUNK_BYTES):
            a, a_is_exact = _compute_token_widths(
                a_ids[row_slice], self._a, texts[row_slice]
            )
            b, b_is_exact = _compute_token_widths(
                b_ids[row_slice], self._b, texts[row_slice]
            )
            valid_mask = a_is_exact & b_is_exact
            columns = self._columns(a.of_texts(valid_mask), b.of_texts(valid_mask))
            yield pa.record_batch({"doc_id": docs["doc_id"][row_slice], **columns})

    def _columns(self, a: _Tokens, b: _Tokens) -> dict[str, pa.Array]:
        a_to_b = find_rightmost_overlaps(a.widths, b.widths)
        b_to_a = find_rightmost_overlaps(b.widths, a.widths)
        a_groups, b_groups = label_groups(a_to_b, b_to_a)
        first_groups = np.append(a_groups, np.int32(0))[a.bounds[:-1]]
        return {
            "a_ids": to_list_array(a.bounds, a.ids),
            "b_ids": to_list_array(b.bounds, b.ids),
            "a_groups": to_list_array(
                a.bounds, a_groups - np.repeat(first_groups, np.diff(a.bounds))
            ),
            "b_groups": to_list_array(
                b.bounds, b_groups - np.repeat(first_groups, np.diff(b.bounds))
            ),
            "notation": self._notation(a, b, a_groups, b_groups),
            "links": _count_links(a, b, a_to_b, b_to_a),
        }

    def _notation(
        self, a: _Tokens, b: _Tokens, a_groups: np.ndarray, b_groups: np.ndarray
    ) -> pa.Array:
        a_offsets, b_offsets = (
            lengths_to_offsets(np.bincount(groups)) for groups in (a_groups, b_groups)
        )
        bounds = a.bounds + b.bounds
        lookup_indices = np.empty(bounds[-1], np.int32)
        lookup_indices[np.arange(len(a.ids)) + b_offsets[a_groups]] = a.ids
        lookup_indices[np.arange(len(b.ids)) + a_offsets[b_groups + 1]] = b.ids
        lookup_indices[a_offsets[1:] + b_offsets[:-1] - 1] += self._id_count
        lookup_indices[a_offsets[1:] + b_offsets[1:] - 1] += 2 * self._id_count
        lookup_indices[bounds[1:][np.diff(bounds) > 0] - 1] += self._id_count
        offsets, data = to_byte_buffers(self._written.take(lookup_indices))
        return from_byte_buffers(offsets[bounds], data, pa.string())


def _count_links(
    a: _Tokens, b: _Tokens, a_to_b: np.ndarray, b_to_a: np.ndarray
) -> pa.MapArray:
    """Count the links for each pair of token ids in each text.

    Every overlap ends where one of its tokens ends, so the rightmost overlaps cover all links.
    """
    text_keys = np.arange(len(a.bounds), dtype=np.int64) << 2 * _ID_BITS
    a_keys = (
        np.repeat(text_keys[:-1], np.diff(a.bounds))
        | a.ids.astype(np.int64) << _ID_BITS
    )
    b_only_ends = np.flatnonzero(a_to_b[b_to_a] != np.arange(len(b_to_a)))
    keys = np.concatenate(
        [a_keys | b.ids[a_to_b], a_keys[b_to_a[b_only_ends]] | b.ids[b_only_ends]]
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    pairs = unique_keys & ((1 << 2 * _ID_BITS) - 1)
    bounds = unique_keys.searchsorted(text_keys).astype(np.int32)
    return pa.MapArray.from_arrays(bounds, pairs, counts.astype(np.int32))


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Encode each full text, prefixed with a space, with two tokenizer files and align the tokens.

    Returns one row per input row, without a shuffle: the ``doc_id``; the ``a_ids`` and ``b_ids``;
    each token's zero-based group id in ``a_groups`` and ``b_groups``; the group ``notation``, such
    as ``a1,a2|b1;a3|b2,b3``; and ``links``, a map from each pair of ids to its link count.

    Special token strings are treated as plain text. A text has no tokens and an empty notation if
    it is null, is empty or does not round-trip through both tokenizers. Document ids may be null,
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    load_a, load_b = (
        broadcast_encoder(docs.sparkSession, path) for path in (a_path, b_path)
    )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(load_a(), load_b())
        for chunk in iter_text_chunks(batches):
            yield from aligner.align(chunk)

    prefixed_text = when(
        col("text") != "", concat(lit(" "), sanitize_text())
    ).otherwise("")
    texts = docs.select(col("doc_id").cast("long"), prefixed_text.alias("text"))
    return texts.mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Return each linked ``pair`` of ``a_id`` and ``b_id`` with its link ``count`` over all rows.

    ``is_best`` flags the highest count for each B id, including ties.
    """
    counts = (
        aligned.select(explode("links").alias("pair", "times"))
        .groupBy("pair")
        .agg(F.sum("times").alias("count"))
        .withColumn("a_id", shiftright("pair", _ID_BITS).cast("int"))
        .withColumn("b_id", col("pair").bitwiseAND((1 << _ID_BITS) - 1).cast("int"))
    )
    counts = materialize(counts, "link-counts")
    # Small enough to broadcast: at most one row per vocabulary token.
    max_counts = broadcast(counts.groupBy("b_id").agg(F.max("count").alias("highest")))
    is_best = (col("count") == col("highest")).alias("is_best")
    return counts.join(max_counts, "b_id").select(
        "pair", "a_id", "b_id", "count", is_best
    )


def with_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with support metrics based on the link counts of the whole table.

    ``n_links`` counts a row's links, ``n_best`` counts those whose pair is flagged ``is_best``, and
    ``count_sum`` sums the table-wide pair count of every link. Rows without links get zeros, and
    duplicate rows are each counted. Other columns are preserved unless they have one of these
    names. They are materialized to the shared directory, so drop large columns first.

    Pair counts are broadcast if there are at most ``max_broadcast_pairs``. Otherwise a shuffle join
    is used, and adaptive query execution splits the partitions skewed by frequent pairs.
    """
    metric_names = ("n_links", "n_best", "count_sum")
    other_cols = [
        aligned[f"`{name}`"] for name in aligned.drop("links", *metric_names).columns
    ]
    # Materializing the generated row ids keeps them stable across task retries.
    with_row_ids = aligned.select(
        struct(*other_cols).alias("row"),
        "links",
        monotonically_increasing_id().alias("number"),
    )
    materialized = materialize(with_row_ids, "aligned")
    counts = materialize(
        link_counts(materialized).select("pair", "count", "is_best"), "link-ranks"
    )
    if counts.count() <= max_broadcast_pairs:
        counts = broadcast(counts)
    occurrences = col("times")
    weights = (
        occurrences,
        when(col("is_best"), occurrences),
        occurrences * col("count"),
    )
    support = (
        materialized.select("number", explode("links").alias("pair", "times"))
        .join(counts, "pair")
        .groupBy("number")
        .agg(
            *(F.sum(weight).alias(name) for name, weight in zip(metric_names, weights))
        )
    )
    joined = materialized.drop("links").join(support, "number", "left")
    return joined.select(
        "row.*", *(coalesce(name, lit(0)).alias(name) for name in metric_names)
    )
