"""Per-class interpolated Kneser-Ney bigram models with a shared lowest-order backoff."""

from dataclasses import dataclass

import numpy as np

DISCOUNT = 0.75
# The symbol for out-of-vocabulary words. It is predicted, but never used as context.
OTHER_SYMBOL = 0


@dataclass(frozen=True)
class KneserNey:
    """The bigram model of one class over the symbols ``0 .. len(unigram) - 1``."""

    bigrams: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    unigram: np.ndarray

    @classmethod
    def fit(
        cls, bigrams: np.ndarray, counts: np.ndarray, unigram: np.ndarray
    ) -> "KneserNey":
        """Fit on the counts of sorted bigrams, encoded as ``previous * len(unigram) + symbol``."""
        size = len(unigram)
        is_valid = (counts > 0) & (bigrams // size != OTHER_SYMBOL)
        bigrams = bigrams[is_valid]
        counts = counts[is_valid]
        previous = bigrams // size
        totals = np.bincount(previous, counts, minlength=size)
        n_successors = np.bincount(previous, minlength=size)
        backoff = np.divide(
            DISCOUNT * n_successors, totals, out=np.ones(size), where=totals > 0
        )
        return cls(bigrams, (counts - DISCOUNT) / totals[previous], backoff, unigram)

    def log_probability(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each symbol given the previous one."""
        probs = self.backoff[previous] * self.unigram[symbols]
        if len(self.bigrams):
            bigram_keys = previous * len(self.unigram) + symbols
            indices = np.minimum(
                np.searchsorted(self.bigrams, bigram_keys), len(self.bigrams) - 1
            )
            probs += np.where(
                self.bigrams[indices] == bigram_keys, self.discounted[indices], 0.0
            )
        return np.log(probs)


def _interpolate(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Apply absolute discounting and redistribute the freed mass according to ``lower_order``."""
    if not counts.any():
        return lower_order
    backoff_mass = DISCOUNT * np.count_nonzero(counts)
    return (
        np.maximum(counts - DISCOUNT, 0) + backoff_mass * lower_order
    ) / counts.sum()


def fit_classes(
    bigrams: np.ndarray, counts: list[np.ndarray], continuations: list[np.ndarray]
) -> list[KneserNey]:
    """Fit one model per class from its counts of the same distinct ``bigrams``.

    Each class backs off to its ``continuations``: the number of distinct words that precede each
    symbol. These in turn back off to continuation counts pooled over all classes, so an expression
    unseen in one class still gets a probability estimated from the others.
    """
    size = len(continuations[0])
    order = np.argsort(bigrams)
    pooled = _interpolate(
        np.bincount(bigrams % size, minlength=size), np.full(size, 1 / size)
    )
    return [
        KneserNey.fit(
            bigrams[order], class_counts[order], _interpolate(context_counts, pooled)
        )
        for class_counts, context_counts in zip(counts, continuations, strict=True)
    ]
