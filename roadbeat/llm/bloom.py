"""Bloom filters over 64-bit hashes, built with Spark and probed with NumPy."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

MAX_BITS = 2**30


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which permutes the 64-bit integers."""
    return np.random.default_rng(seed).integers(
        0, 2**64, count, dtype=np.uint64
    ) | np.uint64(1)


@dataclass(frozen=True)
class BloomShape:
    """Filter sizing: ``2 ** log_bits`` bits (at most ``MAX_BITS``), ``probes`` hashes per key."""

    log_bits: int
    probes: int

    @classmethod
    def of(cls, min_bits: float, probes: int) -> "BloomShape":
        """Return the smallest shape with at least ``min_bits`` bits, capped at ``MAX_BITS``."""
        return cls(math.ceil(math.log2(min(max(min_bits, 64), MAX_BITS))), probes)

    @classmethod
    def for_error_rate(cls, num_keys: int, error_rate: float) -> "BloomShape":
        """Size a filter for ``num_keys`` keys and a false positive rate of about ``error_rate``."""
        probes = max(1, math.ceil(-math.log2(error_rate)))
        return cls.of(num_keys * probes / math.log(2), probes)

    def places(
        self, hashes: np.ndarray, multiplier: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask of each hash for one probe."""
        positions = (hashes * multiplier) >> np.uint64(64 - self.log_bits)
        return (positions >> np.uint64(6)).view(np.int64), np.uint64(1) << (
            positions & np.uint64(63)
        )

    def passing(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter stored in ``words`` might contain."""
        candidates = None
        for multiplier in generate_odd_multipliers(self.probes, seed=0):
            word_index, bit_mask = self.places(hashes, multiplier)
            hits = np.flatnonzero(words[word_index] & bit_mask)
            candidates = hits if candidates is None else candidates[hits]
            hashes = hashes[hits]
        return candidates


def build_bloom_filter(
    keys: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray], shape: BloomShape
) -> np.ndarray:
    """Build a Bloom filter over ``keys``. Only its 64-bit words are collected to the driver."""

    def emit_bit_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in map(hash_fn, batches):
            for multiplier in generate_odd_multipliers(shape.probes, seed=0):
                word_index, bit_mask = shape.places(hashes, multiplier)
                yield pa.record_batch(
                    {"word": word_index, "bits": bit_mask.view(np.int64)}
                )

    bit_masks = keys.mapInArrow(emit_bit_masks, "word BIGINT, bits BIGINT")
    nonzero_words = (
        bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(2 ** (shape.log_bits - 6), np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)
