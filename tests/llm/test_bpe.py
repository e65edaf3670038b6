"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadbeat.llm.bpe import (
    DEFAULT_VOCABULARY,
    Codec,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from roadbeat.llm.jobs import token_digests
from roadbeat.sources.tables import read_table

FOLDER = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(FOLDER / DEFAULT_VOCABULARY))


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_library_on_edge_cases(library):
    rng = random.Random(0)
    spaces = [chr(c) for c in range(sys.maxunicode) if chr(c).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    fragments = [
        *spaces,
        *"aaeéß中😀١Ⅷ_.\x00",
        "  ",
        "'s",
        "'LL",
        "12",
        "e\u0301",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(4000)]
    texts += ["a" * 30_001, " " * 5000 + "x", "ab" * 9000]
    codec = Codec(read_vocabulary())
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_ids(library, text) for text in texts]
    assert codec.decode(encoded).to_pylist() == texts


def test_pre_tokenization_matches_library_for_all_code_points(library):
    codec = Codec(read_vocabulary())
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(characters)
    # Adjacent code points share a piece only if they are in the same character class.
    # The library's piece strings use one character per byte.
    expected = [len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    pieces = codec.pieces(text)
    assert [len(piece.encode()) for piece in pieces] == expected
    samples = [
        f"a{char}1{char} {char}'s"
        for piece in [*pieces, "\u0558"]
        for char in piece[0] + piece[-1]
    ]
    assert codec.encode(pa.array(samples)).to_pylist() == [
        encode_ids(library, s) for s in samples
    ]


def test_digests_match_library_on_sample_data(spark, small_data, library):
    expected = []
    for doc in read_table(spark, small_data, "documents").collect():
        ids = encode_ids(library, doc.text)
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(token_digests(spark, small_data).collect()) == sorted(expected)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "no id", 0),
        (3, "twice", 0),
        (3, "twice", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, token_ids INT")
    decoded = map(tuple, decode_documents(encode_documents(docs)).collect())
    assert sorted(decoded, key=str) == sorted(
        ((n, text or "") for n, text, _ in rows), key=str
    )
    assert encode_documents(docs.limit(0)).count() == 0


def test_decoding_malformed_ids_matches_library(spark, library):
    truncated_ids = encode_ids(library, "a😀")[:-1]
    rows = [(0, truncated_ids), (1, [64, None, 999_999, 65]), (2, None)]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id INT, token_ids ARRAY<INT>")
    )
    assert sorted(decoded.collect()) == [
        (0, library.decode(truncated_ids)),
        (1, "ab"),
        (2, ""),
    ]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="no byte-level BPE"):
        read_vocabulary(str(FOLDER / "word_bpe_49k.json"))
