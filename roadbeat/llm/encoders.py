"""Fast Arrow batch encoders built on pretrained tokenizers, for operators that use token ids."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Protocol

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from roadbeat.llm.bpe import MAX_VOCABULARY_BYTES, PIECE_PATTERN, read_vocabulary
from roadbeat.llm.segments import SegmentCache, Segmenter

# A whitespace run longer than this many characters could overflow tiktoken's regex stack.
_MAX_FAST_PATH_SEGMENT_LENGTH = 10_000
# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
# Prepended to each segment to absorb the leading space that SentencePiece adds to its input.
_SEGMENT_PREFIX = "\n"


class Encoder(Protocol):
    """A tokenizer that adds no prefix space or special tokens to a text."""

    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text; ``token_bytes`` maps each id to its bytes."""


class _ByteLevelTokenizer(SegmentCache):
    """Produces the same ids as ``tokenizers``, using tiktoken as a fast path for ordinary words."""

    def __init__(
        self,
        config_json: str,
        strings: list[bytes],
        specials: dict[str, int],
        use_specials: bool,
    ):
        self.token_bytes = pa.array(strings, pa.binary())
        self._file = config_json
        self._specials = list(specials) if use_specials else []
        special_ids = set(specials.values())
        ranks = {
            token: id_ for id_, token in enumerate(strings) if id_ not in special_ids
        }
        self._quick = tiktoken.Encoding(
            "segments", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        super().__init__(
            Segmenter(specials=map(str.encode, self._specials)), self._encode_all
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._specials
        return tokenizer

    def _encode_all(self, segments: list[str]) -> list[list[int]]:
        slow_path = {
            segment
            for segment in segments
            if len(segment) > _MAX_FAST_PATH_SEGMENT_LENGTH
        }
        slow_path |= {
            text for special in self._specials for text in segments if special in text
        }
        return [
            (
                self._library.encode(segment, add_special_tokens=False).ids
                if segment in slow_path
                else self._quick.encode_ordinary(segment)
            )
            for segment in segments
        ]


class _SentencePieceTokenizer(SegmentCache):
    """A SentencePiece BPE model, which merges two symbols only if they form a vocabulary piece."""

    def __init__(self, model_proto: bytes, strings: list[bytes]):
        self.token_bytes = pa.array(strings, pa.binary())
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        # A literal space mark is treated as a space, so it can merge with a following space.
        super().__init__(
            Segmenter([*strings, f"{_SPACE_MARK} ".encode()]), self._encode_all
        )

    def _encode_all(self, segments: list[str]) -> list[list[int]]:
        prefix_ids, *encoded = self._model.encode(
            [_SEGMENT_PREFIX + text for text in ("", *segments)], num_threads=1
        )
        return [ids[len(prefix_ids) :] for ids in encoded]


def tokenizer_path(name: str) -> str:
    """Return the path of the named file in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(
    spark: SparkSession, path: str, use_special_tokens: bool = False
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a factory that tasks call to build their encoder.

    A ``.json`` file is loaded as a byte-level BPE from the ``tokenizers`` library, with special
    tokens treated as plain text unless ``use_special_tokens`` is set. Any other file is loaded as a
    SentencePiece BPE model. Raises ``ValueError`` if the file is too large or the tokenizer alters
    its input text.
    """
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    if path.endswith(".json"):
        encoder_cls, args = _ByteLevelTokenizer, (
            *_read_byte_level(path),
            use_special_tokens,
        )
    else:
        encoder_cls, args = _SentencePieceTokenizer, _read_sentencepiece(path)
    broadcast_args = spark.sparkContext.broadcast(args)
    return lambda: encoder_cls(*broadcast_args.value)


def _read_byte_level(path: str) -> tuple[str, list[bytes], dict[str, int]]:
    vocabulary = read_vocabulary(path)
    config_json = Path(path).read_text(encoding="utf-8")
    merge_ids = [id_ for _, id_ in vocabulary["merges"].values()]
    if merge_ids != sorted(merge_ids) or not json.loads(config_json)[
        "pre_tokenizer"
    ].get("use_regex", True):
        raise ValueError(
            f"{path} does not split words and number its merges in the usual way."
        )
    tokens = vocabulary["strings"]
    return (
        config_json,
        [tokens[id_] for id_ in range(len(tokens))],
        vocabulary["specials"],
    )


def _read_sentencepiece(path: str) -> tuple[bytes, list[bytes]]:
    model_proto = Path(path).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(id_)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for id_, piece in enumerate(
            model.id_to_piece(list(range(model.get_piece_size())))
        )
    ]
    sample = f"{_SEGMENT_PREFIX}  A\tﬁ "
    decoded = b"".join(tokens[id_] for id_ in model.encode(sample))
    if (
        decoded != f" {sample}".encode()
        or sum(_SEGMENT_PREFIX.encode() in token for token in tokens) != 1
    ):
        raise ValueError(
            f"{path} changes texts, or joins line ends to other characters."
        )
    return model_proto, tokens
