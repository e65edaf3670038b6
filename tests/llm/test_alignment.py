"""Test cross-tokenizer alignment against a reference implementation using token byte ranges."""

import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadbeat.llm.alignment import (
    align_documents,
    find_rightmost_overlaps,
    label_groups,
    link_counts,
    with_link_support,
)
from roadbeat.llm.encoders import tokenizer_path
from roadbeat.llm.jobs import alignment_digests
from roadbeat.sources.tables import read_table

TOKENIZER_PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path(
    "piece_bpe_32k.model"
)
A = Tokenizer.from_file(TOKENIZER_PATHS[0])
B = SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])
A.encode_special_tokens = True

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a▁b",
    "<|endoftext|> <s> <0x41>",
    "中文😀é\x00\r\n  x ",
    "twice",
    "twice",
]
EDGE_CASE_TEXTS += ["unbelievably " * 30_000, "ab" * 20_001, "1234567890" * 50]


def piece_bytes(id_):
    piece = B.id_to_piece(id_)
    return (
        bytes([int(piece[1:-1], 16)])
        if B.is_byte(id_)
        else piece.replace("▁", " ").encode()
    )


def reference_alignment(text):
    """Return the alignment groups as (A ids, B ids) tuples, and the token id pair of each link."""
    b_ids = B.encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return [], []
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    # Byte-level token strings use one character per byte.
    a_widths = [len(A.id_to_token(id_)) for id_ in a_ids]
    b_widths = [len(piece_bytes(id_)) for id_ in b_ids]
    byte_to_a, byte_to_b = (
        [n for n, w in enumerate(ws) for _ in range(w)] for ws in (a_widths, b_widths)
    )
    boundaries = sorted(set(accumulate(a_widths)) & set(accumulate(b_widths)))
    groups = [
        (
            a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
            b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]
    return groups, [(a_ids[a], b_ids[b]) for a, b in set(zip(byte_to_a, byte_to_b))]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_digests(docs):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in docs]
    counts = Counter(link for _, _, links in aligned for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups, links in aligned
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(len(text) if text else None, text, 0, 0) for text in EDGE_CASE_TEXTS]
    return spark.createDataFrame(
        rows, "doc_id INT, text STRING, links INT, a_ids INT"
    ).coalesce(2)


def test_digests_match_reference_on_sample_data(spark, small_data):
    docs = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    digests = alignment_digests(spark, small_data)
    assert digests.columns == [
        *(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    ]
    assert Counter(map(tuple, digests.collect())) == reference_digests(docs)


def test_digests_match_reference_on_edge_cases(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = reference_digests(odd_docs.select("doc_id", "text").collect())
    assert (
        Counter(map(tuple, alignment_digests(spark, str(tmp_path)).collect()))
        == expected
    )


def test_tokens_are_labelled_with_their_groups(odd_docs):
    for text, row in zip(
        EDGE_CASE_TEXTS,
        align_documents(odd_docs, *TOKENIZER_PATHS).collect(),
        strict=True,
    ):
        groups, _ = reference_alignment(text)
        for side, actual in enumerate(
            [zip(row.a_groups, row.a_ids), zip(row.b_groups, row.b_ids)]
        ):
            assert list(actual) == [
                (n, i) for n, group in enumerate(groups) for i in group[side]
            ]
        assert row.notation == format_groups(groups)


def test_transitively_overlapping_tokens_form_one_group():
    a_widths = np.array([3, 1, *[2] * 100_000, 4])
    b_widths = np.array([3, *[2] * 100_000, 1, 2, 2])
    overlaps = find_rightmost_overlaps(a_widths, b_widths), find_rightmost_overlaps(
        b_widths, a_widths
    )
    a_groups, b_groups = label_groups(*overlaps)
    assert a_groups.tolist() == [0, *[1] * 100_001, 2]
    assert b_groups.tolist() == [0, *[1] * 100_001, 2, 2]


def test_tied_pairs_are_all_marked_best(spark):
    docs = spark.createDataFrame([(1, "x12"), (2, "y13")], "doc_id INT, text STRING")
    counts = link_counts(align_documents(docs, *TOKENIZER_PATHS)).filter(
        col("b_id") == B.piece_to_id("1")
    )
    expected = [(A.token_to_id(token), 1, True) for token in ("12", "13")]
    assert sorted(counts.select("a_id", "count", "is_best").collect()) == sorted(
        expected
    )


def test_link_support_matches_without_broadcast_and_preserves_columns(odd_docs):
    colliding_columns = {
        name: lit(7) for name in ("number", "row", "pair", "count", "n_best")
    }
    aligned = (
        align_documents(odd_docs, *TOKENIZER_PATHS)
        .select("doc_id", "links")
        .withColumns(colliding_columns)
    )
    shuffled = with_link_support(aligned, max_broadcast_pairs=0)
    assert shuffled.columns[:5] == ["doc_id", "number", "row", "pair", "count"]
    assert Counter(shuffled.collect()) == Counter(with_link_support(aligned).collect())


def test_empty_input_returns_no_rows(odd_docs):
    assert (
        with_link_support(align_documents(odd_docs.limit(0), *TOKENIZER_PATHS)).count()
        == 0
    )
