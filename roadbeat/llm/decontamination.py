"""Detect test set contamination in training documents with MinHash containment search.

Containment is the fraction of an item's distinct word shingles that occur in a document. MinHash
estimates Jaccard similarity instead, which is near zero for a short item in a long document. Items
are therefore grouped into power-of-two size buckets, and for each bucket documents are split into
overlapping windows of twice that size. A copy of an item then fits in one window, giving a lower
bound on their Jaccard similarity that determines the number of hash functions needed.

Each hash value is its own LSH band. A window and an item that share a band are a candidate pair,
which is verified by computing exact containment against the full document. A bounded-size Bloom
filter of the item bands drops documents with no matching band before any shuffle.

Items generated from the same template share bands, and would all be candidates for any document
containing the template text. These high-frequency bands are replaced with enough of the item's
rarest shingles that a document containing the item must match at least one (prefix filtering).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadbeat.llm.bloom import BloomShape, build_bloom_filter, generate_odd_multipliers
from roadbeat.llm.documents import document_key, sanitize_text, exclude_documents
from roadbeat.llm.words import (
    Words,
    iter_low_memory_chunks,
    tokenize_alphanumeric,
    lengths_to_offsets,
)
from roadbeat.operators.joins import null_safe_join
from roadbeat.workspace import materialize

# Keep the Bloom filter sparse so that the first probe rejects nearly every value.
_FILTER_BITS_PER_BAND = 256
_FILTER_PROBES = 4
_MAX_ITEMS_PER_BAND = 8


@dataclass(frozen=True)
class Search:
    """Search settings: shingle width, containment threshold and max miss rate at that threshold."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-4

    def permutations(self) -> np.ndarray:
        """Return enough MinHash permutations to find a bucket's smallest item in a full window."""
        item_size, window_size = 0.5, 2.0
        intersection = self.min_containment * item_size
        jaccard = intersection / (item_size + window_size - intersection)
        return generate_odd_multipliers(
            math.ceil(math.log(self.miss_rate, 1 - jaccard)), seed=1
        )

    def narrowed(self, num_words: int) -> "Search":
        """Return a copy with shingles capped at ``num_words``, so a short item is one shingle."""
        return replace(self, shingle_words=min(self.shingle_words, num_words))

    def shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes for a batch of texts and the shingle count per text."""
        vocab_hashes = np.fromiter(
            map(xxh64_intdigest, words.distinct.to_pylist()), np.uint64
        )
        counts = np.maximum(words.lengths - self.shingle_words + 1, 0)
        starts = np.repeat(words.bounds[:-1], counts) + _get_run_offsets(counts)
        word_hashes = vocab_hashes[words.ids]
        hashes = np.zeros(len(starts), np.uint64)
        for shift, weight in enumerate(
            generate_odd_multipliers(self.shingle_words, seed=2)
        ):
            hashes += word_hashes[starts + shift] * weight
        return hashes ^ (hashes >> np.uint64(32)), counts

    def shingles(self, ids: np.ndarray) -> set[tuple[int, ...]]:
        """Return the exact set of shingles in one text, as tuples of word ids."""
        words = ids.tolist()
        return set(zip(*(words[shift:] for shift in range(self.shingle_words))))


def find_test_items(
    docs: DataFrame, items: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``containment`` for each test item found in a document.

    ``items`` has ``item_id`` and ``text`` columns. Matching ignores case and punctuation, and texts
    are never truncated. An item shorter than one shingle requires an exact match. Null texts, texts
    without words and empty inputs produce no matches. Results are deduplicated, and an id with
    several texts reports its highest containment. ``search.miss_rate`` applies when an item's
    shingles are contiguous in the document; recall is lower when they are scattered.
    """
    items = items.select("item_id", sanitize_text().alias("item")).distinct()
    candidate_docs, candidate_pairs = find_candidates(docs, items, search)
    items_by_doc = (
        null_safe_join(
            candidate_pairs, items.withColumn("item_key", xxhash64("item")), "item_key"
        )
        .groupBy("key")
        .agg(collect_list(struct("item_id", "item")).alias("items"))
    )
    # Shuffle each text only once by joining it to its list of candidate items (a few per band).
    joined = null_safe_join(candidate_docs.select("key", "text"), items_by_doc, "key")

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_low_memory_chunks(batches):
            item_ids, item_texts = chunk["items"].flatten().flatten()
            doc_indices = np.repeat(
                np.arange(len(chunk)), chunk["items"].value_lengths().to_numpy()
            )
            containments = _compute_containments(
                item_texts, chunk["text"], doc_indices, search
            )
            columns = {"key": chunk["key"].take(doc_indices), "item_id": item_ids}
            yield pa.record_batch(
                columns | {"containment": pa.array(containments, pa.float64())}
            )

    schema = joined.selectExpr(
        "key", "items[0].item_id AS item_id", "0D AS containment"
    ).schema
    verified = joined.mapInArrow(verify_candidates, schema).filter(
        col("containment") >= search.min_containment
    )
    best_matches = verified.groupBy("key", "item_id").agg(
        F.max("containment").alias("containment")
    )
    return materialize(best_matches, "contained")


def find_candidates(
    docs: DataFrame, items: DataFrame, search: Search
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents (``key`` and ``text``) and the candidate pairs to verify.

    Each pair has a document ``key`` and an ``item_key``, the hash of the ``item`` column.
    """
    signatures = materialize(_compute_item_signatures(items, search), "signatures")
    item_bands = materialize(_get_selective_bands(signatures, search), "item-bands")
    candidate_docs = materialize(
        _prefilter_documents(docs, item_bands, search), "suspects"
    )
    doc_bands = candidate_docs.select("key", explode("bands").alias("band"))
    return (
        candidate_docs,
        null_safe_join(doc_bands, item_bands, "band")
        .select("key", "item_key")
        .distinct(),
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and max ``containment`` per row.

    The last two include only items that meet the threshold, and are 0 for a clean document.
    """
    matches_by_doc = find_test_items(docs, items, search).groupBy("key")
    totals = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    doc_keys = docs.select(document_key(docs).alias("key"))
    return null_safe_join(doc_keys, totals, "key", "left").select(
        "key.doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: Search = Search()
) -> DataFrame:
    """Drop documents that contain a test item, preserving all columns."""
    return exclude_documents(docs, find_test_items(docs, items, search).select("key"))


def _compute_item_signatures(items: DataFrame, search: Search) -> DataFrame:
    """Compute ``shingles``, shingle ``width``, ``size`` bucket and ``bands`` per item text."""
    permutations = search.permutations()

    def compute_signatures(keys: pa.Array, words: Words, width: int) -> pa.RecordBatch:
        hashes, counts = search.narrowed(width).shingle_hashes(words)
        rows = np.flatnonzero(np.minimum(words.lengths, search.shingle_words) == width)
        offsets = lengths_to_offsets(counts)
        shingle_sets = [
            np.unique(hashes[offsets[row] : offsets[row + 1]]) for row in rows
        ]
        sizes = [1 << (len(shingles) - 1).bit_length() for shingles in shingle_sets]
        minhashes = (
            (shingles[:, None] * permutations).min(axis=0) for shingles in shingle_sets
        )
        return pa.record_batch(
            {
                "item_key": keys.take(rows),
                "width": np.full(len(rows), width),
                "size": sizes,
                "bands": [
                    bands.view(np.int64)
                    for bands in map(_tag_bands_with_size, minhashes, sizes)
                ],
                "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
            }
        )

    def iter_signature_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_low_memory_chunks(batches):
            words = tokenize_alphanumeric(chunk["text"])
            widths = set(np.minimum(words.lengths, search.shingle_words).tolist()) - {0}
            yield from (
                compute_signatures(chunk["item_key"], words, width) for width in widths
            )

    texts = items.select(xxhash64("item").alias("item_key"), col("item").alias("text"))
    schema = """item_key BIGINT, width BIGINT, size BIGINT,
        bands ARRAY<BIGINT>, shingles ARRAY<BIGINT>"""
    return texts.distinct().mapInArrow(iter_signature_batches, schema)


def _get_selective_bands(signatures: DataFrame, search: Search) -> DataFrame:
    """Return ``item_key``, ``width``, ``size`` and ``band`` for each band used as a join key.

    A size of 0 means the band is a shingle hash that can match anywhere in a document.
    Single-shingle items need only this kind of band.
    """

    def with_band_frequency(df: DataFrame) -> DataFrame:
        return null_safe_join(
            df, df.groupBy("band").agg(F.count("*").alias("sharers")), "band"
        )

    bands = signatures.select(
        "item_key", "width", "size", explode("bands").alias("band")
    )
    bands = with_band_frequency(bands)
    is_selective = (col("sharers") <= _MAX_ITEMS_PER_BAND) & (col("size") > 1)
    fallback_items = signatures.join(
        bands.filter(~is_selective).select("item_key"), "item_key", "left_semi"
    )
    max_missing = F.round(F.size("shingles") * (1 - search.min_containment), 6).alias(
        "may_lack"
    )
    shingles = fallback_items.select(
        "item_key", "width", max_missing, explode("shingles").alias("band")
    )
    rank = row_number().over(Window.partitionBy("item_key").orderBy("sharers", "band"))
    rarest = (
        with_band_frequency(shingles)
        .withColumn("rarity", rank)
        .filter("rarity <= may_lack + 1")
    )
    columns = "item_key", "width", "size", "band"
    shingle_bands = rarest.withColumn("size", lit(0)).select(*columns)
    return bands.filter(is_selective).select(*columns).union(shingle_bands)


def _tag_bands_with_size(minima: np.ndarray, size: int) -> np.ndarray:
    """Offset MinHash values by ``size`` so that they match only within the same size bucket."""
    return minima + np.uint64(size)


def _prefilter_documents(
    docs: DataFrame, item_bands: DataFrame, search: Search
) -> DataFrame:
    """Return documents that pass a Bloom filter of the item bands, with the matching ``bands``."""
    buckets = item_bands.groupBy("width", "size").count().collect()
    sizes = sorted(size for _, size, _ in buckets if size)
    permutations = search.permutations()
    exact_widths = {width for width, size, _ in buckets if not size}
    band_count = sum(count for *_, count in buckets)
    shape = BloomShape.of(band_count * _FILTER_BITS_PER_BAND, _FILTER_PROBES)
    bits = build_bloom_filter(
        item_bands, lambda batch: batch["band"].to_numpy().view(np.uint64), shape
    )
    broadcast_bits = docs.sparkSession.sparkContext.broadcast(bits)

    def iter_bands(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width in exact_widths | {search.shingle_words}:
            hashes, counts = search.narrowed(width).shingle_hashes(words)
            if width in exact_widths:
                yield np.repeat(np.arange(len(counts)), counts), hashes
            if width == search.shingle_words:
                yield from _iter_window_bands(hashes, counts, sizes, permutations)

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_low_memory_chunks(batches):
            bands_by_row: dict[int, set[int]] = {}
            for doc_indices, bands in iter_bands(tokenize_alphanumeric(chunk["text"])):
                hits = shape.passing(broadcast_bits.value, bands)
                for row, band in zip(
                    doc_indices[hits].tolist(), bands[hits].view(np.int64)
                ):
                    bands_by_row.setdefault(row, set()).add(band)
            doc_bands = pa.array(map(list, bands_by_row.values()), pa.list_(pa.int64()))
            yield chunk.take(pa.array(bands_by_row, pa.int64())).append_column(
                "bands", doc_bands
            )

    texts = docs.select(document_key(docs).alias("key"), sanitize_text().alias("text"))
    schema = texts.withColumn("bands", lit(None).cast("ARRAY<BIGINT>")).schema
    return texts.mapInArrow(filter_batches, schema)


def _iter_window_bands(
    hashes: np.ndarray, counts: np.ndarray, sizes: list[int], permutations: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and bands of all windows, for each permutation and size.

    A window spans two adjacent blocks of ``size`` shingles. MinHash values for larger blocks are
    computed from those of smaller blocks.
    """
    layouts, prev_size = [], 1
    for size in sizes:
        step = size // prev_size
        block_counts = -(-counts // step)
        positions = _get_run_offsets(block_counts)
        doc_indices = np.repeat(np.arange(len(counts)), block_counts)
        starts = lengths_to_offsets(counts)[doc_indices] + positions * step
        next_blocks = np.arange(len(positions)) + (
            positions + 1 < block_counts[doc_indices]
        )
        layouts.append((size, starts, next_blocks, doc_indices))
        counts, prev_size = block_counts, size
    for permutation in permutations if len(hashes) else ():
        minhashes = hashes * permutation
        for size, starts, next_blocks, doc_indices in layouts:
            minhashes = np.minimum.reduceat(minhashes, starts)
            yield doc_indices, _tag_bands_with_size(
                np.minimum(minhashes, minhashes[next_blocks]), size
            )


def _get_run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def _compute_containments(
    items: pa.Array, texts: pa.Array, doc_indices: np.ndarray, search: Search
) -> list[float]:
    """Return the fraction of the shingles of each ``items[i]`` in ``texts[doc_indices[i]]``."""
    encoded = pa.concat_arrays([items, texts]).dictionary_encode()
    words = tokenize_alphanumeric(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    widths = np.minimum(words.lengths, search.shingle_words)
    shingle_cache = {}

    def get_shingles(index: int, width: int) -> set[tuple[int, ...]]:
        if (index, width) not in shingle_cache:
            ids = words.ids[words.bounds[index] : words.bounds[index + 1]]
            shingle_cache[index, width] = search.narrowed(width).shingles(ids)
        return shingle_cache[index, width]

    def compute_containment(item_idx: int, text_idx: int) -> float:
        item_shingles = get_shingles(item_idx, widths[item_idx])
        return len(item_shingles & get_shingles(text_idx, widths[item_idx])) / max(
            len(item_shingles), 1
        )

    return list(
        map(
            compute_containment,
            indices[: len(items)],
            indices[len(items) + doc_indices],
        )
    )
