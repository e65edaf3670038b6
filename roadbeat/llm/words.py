"""Splitting Arrow batches of texts into words, inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some twenty times the size of the text, so texts are handled in chunks.
CHUNK_BYTES = 2 * 1024**2
SMALL_CHUNK_BYTES = 512 * 1024

_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class Words:
    """Several texts as words: text ``i`` is ``distinct`` at ``ids[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each element of ``ids`` belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Add up, text by text, a value given for each element of ``ids``."""
        return np.bincount(self.owners, values, minlength=len(self.bounds) - 1).astype(
            np.float64
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Runs of anything but ASCII white space, as they are written."""
    return _split_words(texts)


def tokenize_whitespace_lowercase(texts: pa.Array) -> Words:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return _split_words(pc.ascii_lower(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Runs of letters, marks and digits of any script, in lower case."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    validity, offsets, data = texts.buffers()
    spaced = pa.py_buffer(bytes(data or b"").translate(_ASCII_SEPARATORS_TO_SPACE))
    buffers = [validity, offsets, spaced]
    return _split_words(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


def _split_words(texts: pa.Array) -> Words:
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    words = pieces.values.filter(pa.array(is_word)).dictionary_encode()
    bounds = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return Words(words.dictionary, words.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """The index of each value in ``table``, or -1."""
    return pc.index_in(values, table.cast(values.type)).fill_null(-1).to_numpy()


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Arrow lists, of which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of texts without nulls, and all their bytes in a row. Nothing is copied."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def from_byte_buffers(
    bounds: np.ndarray, data: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of :func:`raw_bytes`, as strings or binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def chunk_ranges(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive ranges of about ``size`` bytes each; a longer text stays whole."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


def low_memory_ranges(texts: pa.Array) -> Iterator[slice]:
    """Small ranges, before and after which Arrow hands back the memory that it no longer uses.

    A Python worker outlives its task, and would otherwise keep the peak of all that it has run.
    """
    pa.default_memory_pool().release_unused()
    yield from chunk_ranges(texts, SMALL_CHUNK_BYTES)
    pa.default_memory_pool().release_unused()


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in chunks by the size of their ``text``, which is never null."""
    for batch in batches:
        for rows in chunk_ranges(batch["text"]):
            yield batch[rows]


def iter_low_memory_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The same in :func:`lean_ranges`, for work that gains little from large chunks."""
    return (
        batch[rows] for batch in batches for rows in low_memory_ranges(batch["text"])
    )
