"""Detect and collapse periodic runs (tandem repeats) of words in a text.

Degenerate text generation and stuck crawlers produce such loops, with periods from one word to
thousands. The search is worst-case O(n log^2 n) for n words and compares words, not their hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadbeat.llm.documents import sanitize_text
from roadbeat.llm.ntt import compute_block_mismatches
from roadbeat.llm.words import (
    Words,
    to_list_array,
    tokenize_whitespace,
    lengths_to_offsets,
    iter_text_chunks,
)

MIN_REPEATS = 4
MIN_LENGTH = 6

_RUNS_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, "
    "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
)


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text per row, without a shuffle.

    Words are split on ASCII whitespace, indexed from 0 and compared without normalization. A run
    is a maximal periodic span of ``length`` words from ``start``, with its smallest ``period``.
    It has at least ``min_length`` words and ``min_repeats`` periods; ``min_repeats`` must be at
    least four. Runs may overlap or nest, and are sorted by start, then period. ``collapsed`` drops
    each run's words after its first period and joins the remaining words with single spaces.

    Texts of up to 2**28 words are searched in full. A null or empty text has no words or runs, and
    collapses to an empty string. Ids may be null, duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"Runs of fewer than {MIN_REPEATS} periods could be missed.")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = tokenize_whitespace(chunk["text"])
            runs = find_runs_in_words(words, min_repeats, min_length)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **_build_run_columns(words, *runs.T)}
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(search_partition, _RUNS_SCHEMA)


def find_runs_in_words(words: Words, min_repeats: int, min_length: int) -> np.ndarray:
    """Return each run's start in ``words.ids``, length and period, sorted by start and period.

    The block size doubles on each pass (1, 2, 4, ...); block size b finds periods in [b, 2b).
    """
    # Terminate each text with a unique sentinel so that runs cannot cross text boundaries.
    sentinels = len(words.distinct) + np.arange(len(words.lengths))
    symbols = np.insert(words.ids.astype(np.int64), words.bounds[1:], sentinels)
    positions = np.insert(np.arange(len(words.ids)), words.bounds[1:], -1)
    text_lengths = np.repeat(words.lengths, words.lengths + 1)

    candidates = [np.empty((0, 3), np.int64)]
    block_size = 1
    while (
        long_enough := text_lengths >= max(min_length, min_repeats * block_size)
    ).any():
        if not long_enough.all():
            symbols = symbols[long_enough]
            positions = positions[long_enough]
            text_lengths = text_lengths[long_enough]
        start, length, period = _extend_seeds(symbols, block_size)
        is_run = length >= np.maximum(min_length, min_repeats * period)
        candidates.append(np.column_stack([positions[start], length, period])[is_run])
        block_size *= 2

    # Runs are also found at multiples of their period. Sort and deduplicate, keeping the smallest.
    spans = np.unique(np.vstack(candidates), axis=0)
    runs = spans[np.diff(spans[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extend_seeds(
    symbols: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the seeds for one block size to maximal spans; return their start, length and period.

    Consecutive seeds with the same lag belong to the same span. The span extends less than one
    block beyond them, since otherwise there would be another seed.
    """
    padding = symbols.max() + 1 + np.arange(2 * block_size + -len(symbols) % block_size)
    padded = np.concatenate([symbols, padding])
    seeds, lags = _find_seeds(padded, block_size)
    is_start = (np.diff(seeds, prepend=-2 * block_size) != block_size) | (
        np.diff(lags, prepend=0) != 0
    )
    start = seeds[is_start]
    end = seeds[np.roll(is_start, -1)] + 2 * block_size
    period = lags[is_start]
    # Negative indices wrap around to the padding, which never matches.
    start = start - _count_consecutive_matches(
        padded, start - 1, period, -np.arange(block_size)
    )
    end = end + _count_consecutive_matches(padded, end, period, np.arange(block_size))
    return start, end + period - start, period


def _find_seeds(symbols: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and smallest lag of each adjacent block pair that recurs at a common lag.

    In a run of four periods, the first three recur, so it contains at least one such pair. The pair
    covers a full period, so within the run it recurs only at multiples of the period.
    """
    block_matches = compute_block_mismatches(symbols, block_size) == 0
    pair_matches = block_matches[:, :-1] & block_matches[:, 1:]
    while True:
        pairs = np.flatnonzero(pair_matches.any(axis=0))
        shifts = pair_matches[:, pairs].argmax(axis=0)
        match_lengths = _count_consecutive_matches(
            symbols, pairs * block_size, block_size + shifts, np.arange(2 * block_size)
        )
        # A nonzero sum of squares can be a multiple of the modulus, giving a false positive.
        if not (false_positives := match_lengths < 2 * block_size).any():
            return pairs * block_size, block_size + shifts
        pair_matches[shifts[false_positives], pairs[false_positives]] = False


def _count_consecutive_matches(
    symbols: np.ndarray, starts: np.ndarray, lags: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each start, count the leading ``offsets`` at which the symbol recurs at the given lag."""
    positions = starts[:, None] + offsets
    mismatches = symbols[positions] != symbols[positions + lags[:, None]]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), len(offsets))


def _build_run_columns(
    words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    run_offsets = start.searchsorted(words.bounds)
    local_start = start - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [local_start, length, period], ["start", "length", "period"]
    )

    size = len(words.ids) + 1
    drop_starts, drop_ends = (
        np.bincount(start + offset, minlength=size) for offset in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    remaining = to_list_array(
        lengths_to_offsets(keep_mask)[words.bounds],
        words.distinct.take(words.ids[keep_mask]),
    )
    return {
        "n_words": words.lengths,
        "runs": to_list_array(run_offsets, runs),
        "collapsed": pc.binary_join(remaining, pa.scalar(" ", words.distinct.type)),
    }
