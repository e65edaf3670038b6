"""Sums of squared differences via the number-theoretic transform (NTT), with no rounding error."""

import numpy as np

# An NTT prime supporting lengths up to 2**26, and a primitive root. Products of values accumulated
# over 26 butterfly stages stay below 2**63, so only the products need modular reduction.
MODULUS, _ROOT = 7 * 2**26 + 1, 3
MAX_BLOCK_SIZE = 2**25

# Approximate number of values per transform tile, chosen to fit in the CPU cache.
_TILE_VALUES = 2**15


def _reduce_modulo(values: np.ndarray) -> np.ndarray:
    # NumPy vectorizes division by a constant, but not the modulo operator.
    return values - values // MODULUS * MODULUS


def _roots_of_unity(size: int) -> np.ndarray:
    """Return the twiddle factors: the first ``size / 2`` powers of a ``size``-th root of unity."""
    root = pow(_ROOT, (MODULUS - 1) // size, MODULUS)
    powers = np.ones(1, np.int64)
    while 2 * len(powers) < size:
        powers = np.concatenate(
            [powers, _reduce_modulo(powers * pow(root, len(powers), MODULUS))]
        )
    return powers


def transform(columns: np.ndarray) -> np.ndarray:
    """Compute the NTT of each column of residues. The column length must be a power of two."""
    size = len(columns)
    roots = _roots_of_unity(size)
    values = columns.reshape(1, -1)
    while (stage_size := len(values)) < size:
        half = values.shape[1] // 2
        even, odd = values[:, :half], values[:, half:]
        if stage_size > 1:
            odd = _reduce_modulo(odd * roots[:: size // (2 * stage_size), None])
        values = np.empty((2 * stage_size, half), np.int64)
        np.add(even, odd, out=values[:stage_size])
        np.subtract(even, odd, out=values[stage_size:])
    return _reduce_modulo(values)


def compute_block_mismatches(symbols: np.ndarray, block_size: int) -> np.ndarray:
    """Compare each block with the symbols that follow it at lags of one to two block lengths.

    Entry ``[s, j]`` is the sum of squared differences, modulo ``MODULUS``, between block ``j`` and
    the symbols ``block_size + s`` positions later. It is 0 whenever the two are equal.
    ``block_size`` must be a power of two that divides the length of ``symbols``. The last two
    blocks are only used as lookahead.
    """
    if block_size > MAX_BLOCK_SIZE:
        raise ValueError(f"Blocks can have at most {MAX_BLOCK_SIZE} symbols.")
    blocks = symbols.reshape(-1, block_size)
    stride = max(_TILE_VALUES // (2 * block_size), 8)
    tiles = (
        blocks[start : start + stride + 2]
        for start in range(0, len(blocks) - 2, stride)
    )
    return np.hstack(
        [
            _compute_tile_mismatches(np.ascontiguousarray(tile.T, np.int64))
            for tile in tiles
        ]
    )


def _compute_tile_mismatches(blocks: np.ndarray) -> np.ndarray:
    """Compute sum((x - y)^2) from prefix sums of x^2 and y^2, minus twice the cross-correlation."""
    blocks, block_size = _reduce_modulo(blocks), len(blocks)
    size = 2 * block_size
    spectra = transform(np.vstack([blocks, np.zeros_like(blocks)]))
    # A window spans the next two blocks. Shifting the second by size / 2 negates its odd terms.
    windows = spectra[:, 1:-1] + spectra[:, 2:] * np.tile([[1], [-1]], (block_size, 1))
    # Reversing the window's spectrum lets the forward transform recover the cross-correlation.
    correlation = transform(
        _reduce_modulo(spectra[:, :-2] * windows[-np.arange(size)])
    )[:block_size]

    squares = _reduce_modulo(blocks * blocks)
    prefix_sums = np.cumsum(squares, axis=0)
    exclusive_sums = prefix_sums - squares
    totals = prefix_sums[-1]
    energy = (
        (totals[:-2] + totals[1:-1]) - exclusive_sums[:, 1:-1] + exclusive_sums[:, 2:]
    )
    return _reduce_modulo(energy - correlation * (2 * pow(size, -1, MODULUS)))
