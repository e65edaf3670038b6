"""Byte-level BPE tokenization: encode text to token ids and decode ids back to text.

The vocabulary is a JSON file in the ``tokenizers`` library format, and the output matches that
library exactly. Encoding and decoding are both row-wise and require no shuffle.
"""

import json
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, normalizers

from roadbeat.llm.documents import sanitize_text
from roadbeat.llm.segments import SegmentCache, Segmenter
from roadbeat.llm.words import iter_low_memory_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 * 1024**2

# Byte-level pre-tokenization pattern. Tokens never cross piece boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_REMOVED = -1


def read_vocabulary(path: str | None = None) -> dict[str, Any]:
    """Load lookup tables from a tokenizer file, by default the one in ``TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be sent to every executor.")
    spec = json.loads(file.read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if model["type"] != "BPE" or spec["normalizer"] or not is_byte_level:
        raise ValueError(f"{file} is no byte-level BPE that takes texts as they are.")

    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }
    ids = model["vocab"]
    specials = {tok["content"]: tok["id"] for tok in spec["added_tokens"]}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, s))
        for s, id_ in ids.items()
        if s not in specials
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "byte_ids": [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        "merges": {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        },
        "specials": specials,
        "strings": id_to_bytes
        | {id_: content.encode() for content, id_ in specials.items()},
    }


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first, breaking ties from left to right.

    Symbols are stored in a doubly linked list, with candidate merges of adjacent pairs in a heap.
    An entry is stale if its symbols have changed since it was pushed, and is skipped when popped.
    """
    end = len(symbols)
    prev_links = list(range(-1, end))
    next_links = list(range(1, end + 1))
    heap = [
        (merge, left, pair)
        for left, pair in enumerate(zip(symbols, symbols[1:]))
        if (merge := merges.get(pair))
    ]
    heapify(heap)
    while heap:
        (_, merged), left, (first, second) = heappop(heap)
        right = next_links[left]
        if symbols[left] != first or right == end or symbols[right] != second:
            continue
        symbols[left], symbols[right] = merged, _REMOVED
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if prev_idx >= 0 and (merge := merges.get(pair := (symbols[prev_idx], merged))):
            heappush(heap, (merge, prev_idx, pair))
        if next_idx < end and (
            merge := merges.get(pair := (merged, symbols[next_idx]))
        ):
            heappush(heap, (merge, left, pair))
    return [symbol for symbol in symbols if symbol != _REMOVED]


class _AsciiClassMap(dict):
    """Maps each code point to an ASCII character of the same class for pre-tokenization.

    Letter and digit classes vary between Unicode versions, so classification is delegated to the
    ``tokenizers`` library and cached per character.
    """

    def __init__(self):
        super().__init__((code, chr(code)) for code in range(128))
        classes = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t", r"[^a0\t]": "!"}
        steps = [
            normalizers.Replace(Regex(pattern), char)
            for pattern, char in classes.items()
        ]
        self._classify = normalizers.Sequence(steps).normalize_str

    def __missing__(self, code: int) -> str:
        return self.setdefault(code, self._classify(chr(code)))


class Codec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: dict[str, Any]):
        self._strings = vocabulary["strings"]
        self._specials = vocabulary["specials"]
        self._byte_ids = vocabulary["byte_ids"]
        self._merges = vocabulary["merges"]
        self._stand_ins = _AsciiClassMap()
        self._piece = regex.compile(PIECE_PATTERN)
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        segmenter = Segmenter(specials=map(str.encode, self._specials))
        self._cache = SegmentCache(
            segmenter, lambda segments: list(map(self._encode_segment, segments))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding special token strings as special tokens."""
        return self._cache.encode(texts)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize text that has no special tokens into independently encoded pieces."""
        if text.isascii():
            return self._piece.findall(text)
        matches = self._piece.finditer(text.translate(self._stand_ins))
        return [text[slice(*match.span())] for match in matches]

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for index, part in enumerate(self._special.split(segment)):
            if index % 2:
                ids.append(self._specials[part])
                continue
            for piece in self.pieces(part):
                symbols = [self._byte_ids[byte] for byte in piece.encode()]
                ids += merge_symbols(symbols, self._merges)
        return ids

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each row of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        rows = (row.values.drop_null().to_numpy().tolist() for row in token_ids)
        byte_strings = (
            b"".join(filter(None, map(self._strings.get, ids))) for ids in rows
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )


def encode_documents(
    docs: DataFrame, vocabulary_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids`` and optionally ``decoded`` text.

    No truncation, padding or extra tokens are applied. Null or empty text produces no tokens,
    duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for chunk in iter_low_memory_chunks(batches):
            columns = {
                "doc_id": chunk["doc_id"],
                "token_ids": codec.encode(chunk["text"]),
            }
            if with_decoded:
                columns["decoded"] = codec.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id BIGINT, token_ids ARRAY<INT>" + (
        ", decoded STRING" if with_decoded else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode_documents(
    encoded: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(col("token_ids"), array()).cast("ARRAY<INT>").alias("ids")
    doc_tokens = encoded.select(col("doc_id").cast("long"), ids)
    return doc_tokens.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")
