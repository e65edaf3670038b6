"""Task-local spherical-cap filtering with random product codes.

A filter is a direction, and a unit vector passes it if their dot product exceeds a threshold.
Similar vectors tend to pass the same filters. Each code randomly rotates the vectors and splits
them into a few blocks, each with a codebook of random unit codewords. Its filters are the Cartesian
product of the codebooks. This yields millions of filters from a few hundred codewords, and allows
a vector's matching filters to be enumerated without an exhaustive search.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# Expected filters passed per vector per code, and expected unrelated vectors in each filter.
_FILTERS_PER_CODE = 2
_FALSE_POSITIVES_PER_FILTER = 0.05
_MAX_CODEBOOK_SIZE = 192
# Shorter vectors are padded to fill the blocks, and longer ones are projected onto them.
_BLOCK_WIDTHS = (16, 64)
_TRIAL_PAIRS = 4000
_MAX_TRIAL_DIMENSIONS = 1024
_VECTOR_BATCH_SIZE = 2048


def _normalize(vectors: np.ndarray, axis: int = -1) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=axis, keepdims=True)


@dataclass(frozen=True)
class ProductCodes:
    """A set of ``count`` independent random product codes.

    Each code has ``books`` codebooks, each holding ``words`` codewords of dimension ``width``.
    """

    count: int
    books: int
    words: int
    width: int

    @classmethod
    def for_corpus(
        cls, num_vectors: int, dimensions: int, min_cosine: float, miss_rate: float
    ) -> "ProductCodes":
        """Size the codes so that random collisions per vector stay constant as the corpus grows.

        The number of codes is derived from the recall of a single code at exactly ``min_cosine``.
        Random rotation makes recall independent of the data, so it is estimated on random pairs.
        """
        num_filters = (
            max(num_vectors, 1000) * _FILTERS_PER_CODE / _FALSE_POSITIVES_PER_FILTER
        )
        num_codebooks = math.ceil(math.log(num_filters, _MAX_CODEBOOK_SIZE))
        width = int(np.clip(math.ceil(dimensions / num_codebooks), *_BLOCK_WIDTHS))
        code = cls(
            1, num_codebooks, math.ceil(num_filters ** (1 / num_codebooks)), width
        )

        shape = (
            2,
            _TRIAL_PAIRS,
            min(max(dimensions, num_codebooks * width), _MAX_TRIAL_DIMENSIONS),
        )
        left, orthogonal = _normalize(
            np.random.default_rng(0).standard_normal(shape, np.float32)
        )
        orthogonal = _normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        collisions = set(zip(*code.passed_filters(left))) & set(
            zip(*code.passed_filters(right))
        )
        recall = len({pair for pair, _ in collisions}) / _TRIAL_PAIRS
        if not recall:
            raise ValueError(
                f"Filters cannot find pairs with a cosine as low as {min_cosine}."
            )
        return replace(code, count=math.ceil(math.log(miss_rate, 1 - recall)))

    @property
    def filters_per_vector(self) -> int:
        """Expected number of filters a vector passes across all codes."""
        return self.count * _FILTERS_PER_CODE

    @cached_property
    def threshold(self) -> float:
        """Minimum sum of codeword dot products to pass a filter, derived from the cap area."""
        cosines = np.linspace(1, -1, 20_001)
        areas = np.cumsum((1 - cosines**2) ** ((self.books * self.width - 3) / 2))
        pass_rate = _FILTERS_PER_CODE / self.words**self.books
        return float(np.interp(pass_rate, areas / areas[-1], cosines)) * math.sqrt(
            self.books
        )

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode dot products into matching row indices and filter ids.

        ``scores`` is indexed by (vector, codebook, codeword). A partial combination is pruned once
        the best codewords in the remaining codebooks can no longer bring it up to the threshold.
        """
        max_scores = scores.max(axis=2)
        max_remaining = np.cumsum(max_scores[:, ::-1], axis=1)[:, ::-1] - max_scores
        rows = np.flatnonzero(max_scores.sum(axis=1) >= self.threshold)
        filter_ids = np.zeros(len(rows), np.int64)
        partial_sums = np.zeros(len(rows), scores.dtype)
        for codebook in range(self.books):
            required_scores = (
                self.threshold - partial_sums - max_remaining[rows, codebook]
            )
            candidates, codewords = np.nonzero(
                scores[rows, codebook] >= required_scores[:, None]
            )
            rows = rows[candidates]
            filter_ids = filter_ids[candidates] * self.words + codewords
            partial_sums = partial_sums[candidates] + scores[rows, codebook, codewords]
        return rows, filter_ids

    def passed_filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for the filters each unit vector passes in any code."""
        rows = []
        filter_ids = []
        dimensions = vectors.shape[1]
        code_dim = self.books * self.width
        vectors = vectors.astype(np.float32)
        for code in range(self.count):
            rng = np.random.default_rng([dimensions, code])
            rotation = np.linalg.qr(
                rng.standard_normal((max(dimensions, code_dim), code_dim), np.float32)
            ).Q
            shape = (self.books, self.width, self.words)
            codebooks = _normalize(rng.standard_normal(shape, np.float32), axis=1)
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                rotated = _normalize(
                    vectors[start : start + _VECTOR_BATCH_SIZE] @ rotation[:dimensions]
                )
                blocks = rotated.reshape(-1, self.books, self.width).swapaxes(0, 1)
                batch_rows, batch_filter_ids = self.decode(
                    (blocks @ codebooks).swapaxes(0, 1)
                )
                rows.append(start + batch_rows)
                filter_ids.append(batch_filter_ids * self.count + code)
        return np.concatenate(rows), np.concatenate(filter_ids)
