"""Sign sketches: compact bit signatures for filtering candidates before fetching their vectors.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability angle / pi, regardless of the data. With independent hyperplanes the Hamming
distance would be binomial; using orthogonal sets preserves the mean and reduces the variance.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, exists

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS


def sketch(unit_vectors: np.ndarray) -> np.ndarray:
    """Return a sketch of ``SKETCH_WORDS`` 64-bit integers for each row of ``unit_vectors``."""
    dimensions = unit_vectors.shape[1]
    shape = (
        math.ceil(SKETCH_BITS / dimensions),
        dimensions,
        min(dimensions, SKETCH_BITS),
    )
    orthogonal_sets = np.linalg.qr(
        np.random.default_rng([SKETCH_BITS, 0, dimensions, 1]).standard_normal(shape)
    ).Q
    hyperplanes = np.hstack(orthogonal_sets)[:, :SKETCH_BITS]
    return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)


def compute_max_hamming_distance(min_cosine: float, miss_rate: float) -> int:
    """Return the distance a pair at ``min_cosine`` exceeds with probability below ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob >= miss_rate:
            return bits
    return 0


def any_within_hamming_distance(left: str, right: str, bits: int) -> Column:
    """Check whether any sketch in ``left`` is within distance ``bits`` of any in ``right``."""

    def hamming_distance(a: Column, b: Column) -> Column:
        return sum(
            bit_count(a[word].bitwiseXOR(b[word])) for word in range(SKETCH_WORDS)
        )

    return exists(
        left, lambda a: exists(right, lambda b: hamming_distance(a, b) <= bits)
    )
