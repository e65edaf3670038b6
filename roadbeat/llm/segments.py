"""Segment-level tokenization cache that avoids re-encoding repeated words within a task.

Texts are split only at guaranteed token boundaries, which hold regardless of context. A text's
tokens are therefore the concatenation of its segments' tokens, and most segments repeat.
"""

from collections.abc import Callable, Iterable
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa

from roadbeat.llm.words import (
    Words,
    to_list_array,
    from_byte_buffers,
    lookup_indices,
    to_byte_buffers,
)

ID_LIST_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 16 * 1024**2
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = whitespace.encode() + b"\xc2\xe1\xe2\xe3"
# Bit flags for an adjacent byte pair: split before it, split between its bytes, or never split it.
_CUT_BEFORE, _CUT_BETWEEN, _JOINED = 1, 2, 4


class Segmenter:
    """Splits before a word's leading space, and between an ASCII letter and an ASCII non-letter.

    Byte pairs that occur in any ``unbreakable`` string are never split. ``specials`` are also
    unbreakable, and the whitespace before them is not treated as a word's leading space.
    """

    def __init__(
        self, unbreakable: Iterable[bytes] = (), specials: Iterable[bytes] = ()
    ):
        specials, letters = list(specials), list(ascii_letters.encode())
        word_start_bytes = set(range(256)) - {
            *_WHITESPACE_LEAD_BYTES,
            *(special[0] for special in specials),
        }
        rules = np.zeros((256, 256), np.uint8)
        rules[ord(" "), sorted(word_start_bytes)] |= _CUT_BEFORE
        rules[np.ix_(letters, sorted(set(range(128)) - set(letters)))] |= _CUT_BETWEEN
        for pair in {
            pair
            for token in (*unbreakable, *specials)
            for pair in zip(token, token[1:])
        }:
            rules[pair] |= _JOINED
        self._rules = rules.ravel()

    def split(self, texts: pa.Array) -> Words:
        """Split non-null texts into segments; an empty text has no segments."""
        text_offsets, data = to_byte_buffers(texts)
        # Entry i holds the flags for the byte pair (i - 1, i).
        flags = np.zeros(len(data) + 2, np.uint8)
        flags[1 : len(data)] = self._rules.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        flags[text_offsets] = 0
        split_flags = (flags[:-1] & _CUT_BETWEEN) | (flags[1:] & _CUT_BEFORE)
        is_boundary = (split_flags > 0) & (flags[:-1] < _JOINED)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_byte_buffers(
            segment_offsets, data, pa.string()
        ).dictionary_encode()
        return Words(
            segments.dictionary,
            segments.indices.to_numpy(),
            segment_offsets.searchsorted(text_offsets),
        )


class SegmentCache:
    """Encodes texts segment by segment, storing the token ids in a size-bounded cache."""

    def __init__(
        self, segmenter: Segmenter, encode: Callable[[list[str]], list[list[int]]]
    ):
        self._segmenter, self._encode = segmenter, encode
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments = self._segmenter.split(texts)
        # Look up the cache in the batch, so the hash table holds one batch, not the whole cache.
        batch_indices = lookup_indices(self._known, segments.distinct)
        cache_indices = np.full(len(segments.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        new_segments = segments.distinct.filter(pa.array(is_cache_miss))
        cache_indices[is_cache_miss] = len(self._known) + np.arange(len(new_segments))
        new_ids = pa.array(
            self._encode(new_segments.to_numpy(zero_copy_only=False).tolist()),
            ID_LIST_TYPE,
        )
        self._known = pa.concat_arrays([self._known, new_segments])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids_by_segment = self._ids.take(cache_indices).take(segments.ids)
        if self._known.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        return to_list_array(
            ids_by_segment.offsets.to_numpy()[segments.bounds], ids_by_segment.values
        )
