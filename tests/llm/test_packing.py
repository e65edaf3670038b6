"""Test sequence packing against the tokenizers library, a reference best fit and a round trip."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from roadbeat.llm.encoders import tokenizer_path
from roadbeat.llm.jobs import packed_pieces
from roadbeat.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_documents,
    pack_pieces,
)
from roadbeat.sources.tables import read_table

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def reference_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            tokens = struct.pack(f"<{end - start}I", *ids[start:end])
            yield doc_id, piece, start, end - start, tokens


def reference_best_fit(lengths, capacity):
    """Return the sorted bin loads produced by naive best-fit bin packing."""
    bin_loads = []
    for length in lengths:
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validate_sequence_lengths(rows, capacity):
    """Assert that no sequence has a gap, overlap or overflow, and return the sorted lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id BIGINT, piece INT, length BIGINT")


def test_best_fit_matches_reference():
    rng = random.Random(0)
    for capacity in (1, 7, 100, 1024):
        lengths = [rng.randint(1, capacity) for _ in range(500)]
        placements = zip(*pack_best_fit(lengths, capacity), lengths)
        rows = [
            dict(zip(("sequence_id", "offset", "length"), values))
            for values in placements
        ]
        assert validate_sequence_lengths(rows, capacity) == reference_best_fit(
            lengths, capacity
        )


def test_packed_pieces_match_reference_on_sample_documents(spark, data):
    docs = read_table(spark, data, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 1024)
    ]
    packed = packed_pieces(spark, data)
    assert (
        packed.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    rows = packed.collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths_desc = sorted((piece[3] for piece in expected), reverse=True)
    assert validate_sequence_lengths(rows, 1024) == reference_best_fit(
        lengths_desc, 1024
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, "nor here"),
        (3, "twice"),
        (3, "twice"),
    ]
    docs += [
        (4, "a<|endoftext|>b"),
        (5, " a" * 15),
        (6, " a" * 16),
        (7, "long é " * 20_000),
    ]
    docs_df = spark.createDataFrame(docs, "doc_id INT, text STRING").withColumn(
        "length", lit("x")
    )
    pieces = split_documents(docs_df.coalesce(2), TOKENIZER_PATH, capacity=16, end_id=2)
    actual = Counter()
    for row in assemble_sequences(
        pack_pieces(pieces, 16, pieces_per_share=1000)
    ).collect():
        assert len(row.tokens) == 4 * row.length <= 64
        for offset, length, doc_id, piece in row.spans:
            actual[
                doc_id, piece, bytes(row.tokens[4 * offset : 4 * (offset + length)])
            ] += 1
    assert actual == Counter(
        (ref[0], ref[1], ref[4]) for ref in reference_pieces(docs, 16)
    )
    empty_pieces = split_documents(
        docs_df.limit(0), TOKENIZER_PATH, capacity=16, end_id=2
    )
    assert assemble_sequences(pack_pieces(empty_pieces, 16)).count() == 0


def test_tree_merge_combines_underfilled_bins(spark):
    packed = pack_pieces(
        create_pieces_df(spark, [3] * 64), 200, pieces_per_share=8, fan_in=2
    )
    assert validate_sequence_lengths(packed.collect(), 200) == [192]


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(5.5, 1)) % 1024 + 1 for _ in range(6000)]
    pieces = create_pieces_df(spark, lengths)
    first, second = (
        pack_pieces(
            pieces.repartition(partitions), 1024, pieces_per_share=1000, fan_in=3
        ).collect()
        for partitions in (2, 5)
    )
    assert sorted(first) == sorted(second) and len(first) == len(lengths)
    assert len(validate_sequence_lengths(first, 1024)) <= 1.005 * sum(lengths) / 1024


def test_duplicate_pieces_are_distributed_across_shards(spark):
    duplicates = spark.range(4000).selectExpr(
        "NULL::INT AS doc_id", "0 AS piece", "600 AS length"
    )
    short_pieces = create_pieces_df(spark, [400] * 4000)
    rows = pack_pieces(
        duplicates.union(short_pieces), 1024, pieces_per_share=2000
    ).collect()
    # If all duplicates landed in one shard, 75% of them could not be paired with a short piece.
    assert len(rows) == 8000 and len(validate_sequence_lengths(rows, 1024)) < 4100


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    colliding_cols = {
        name: lit(7) for name in ("row", "item", "share", "count", "offset")
    }
    packed = pack_pieces(
        create_pieces_df(spark, [None, 0, -1, 11, 10]).withColumns(colliding_cols), 10
    )
    assert packed.columns[3:] == [
        "row",
        "item",
        "share",
        "count",
        "sequence_id",
        "offset",
    ]
    assert [row.offset for row in sorted(packed.collect())] == [
        None,
        None,
        None,
        None,
        0,
    ]
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(packed, 0)
