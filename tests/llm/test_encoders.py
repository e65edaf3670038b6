"""Test that per-segment encoding matches whole-text encoding by the reference libraries."""

import random
import sys

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadbeat.llm import segments
from roadbeat.llm.encoders import broadcast_encoder, tokenizer_path

BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")
PIECES = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    fragments = [
        *spaces,
        *"    aast'éß中😀١_.,;\x00▁",
        "  ",
        "'re",
        "the",
        "12",
        "<|endoftext|>",
        "<s>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(6000)]
    return [*random_texts, "a" * 30_001, "x" + " " * 20_000 + "y", "word " * 20_000]


@pytest.mark.parametrize("use_special_tokens", [False, True])
def test_byte_level_ids_match_library(spark, texts, use_special_tokens):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = not use_special_tokens
    expected = [
        enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoder = broadcast_encoder(spark, BYTE_LEVEL, use_special_tokens)()
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_one_megabyte_of_spaces(spark):
    [ids] = (
        broadcast_encoder(spark, BYTE_LEVEL)()
        .encode(pa.array([" " * 2**20 + " a"]))
        .to_pylist()
    )
    assert ids == [220] * 2**20 + [257]


def test_byte_level_merges_match_library_for_all_tokens(spark):
    encoder = broadcast_encoder(spark, BYTE_LEVEL, True)()
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokens = [
        token.decode(errors="ignore") for token in encoder.token_bytes.to_pylist()
    ]
    texts = tokens + list(
        map(str.__add__, tokens, random.Random(0).sample(tokens, len(tokens)))
    )
    expected = [
        enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_sentencepiece_ids_match_library_when_cache_overflows(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(segments, "_CACHE_BYTES", 200_000)
    texts = [text for text in texts if text]
    encoder = broadcast_encoder(spark, PIECES)()
    prefixed = pa.array([f" {text}" for text in texts])
    batches = (
        encoder.encode(prefixed[start : start + 500])
        for start in range(0, len(texts), 500)
    )
    actual = [ids for batch in batches for ids in batch.to_pylist()]
    assert actual == SentencePieceProcessor(model_file=PIECES).encode(texts)


@pytest.mark.parametrize("texts", [[], [""], ["", "a", ""]])
def test_encodes_empty_batches_and_empty_strings(spark, texts):
    encoded = broadcast_encoder(spark, BYTE_LEVEL)().encode(
        pa.array(texts, pa.string())
    )
    assert encoded.to_pylist() == [[64] if text else [] for text in texts]
