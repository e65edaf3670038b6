"""Test SimHash grouping, embedding grouping and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from roadbeat.llm import embeddings, sign_sketches
from roadbeat.llm.cap_filters import ProductCodes
from roadbeat.llm.components import find_local_roots, with_component_ids
from roadbeat.llm.embeddings import (
    _find_spanning_links,
    _shard_filter_hits,
    find_near_duplicate_vectors,
)
from roadbeat.llm.jobs import simhash_groups
from roadbeat.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from roadbeat.sources.tables import read_table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, node STRING"


def label_connected_components(ids, adjacency):
    labels = np.array(ids)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels.tolist()
        labels = new_labels


def build_hamming_adjacency(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "ÄB c",
        "a b\x0bc\x0cd",
        "a\u00a0b c\x1cd e f",
        "x y " * 40_000 + "z",
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_simhash_groups_match_brute_force(spark, small_data):
    docs = read_table(spark, small_data, "documents").collect()
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    ids = [doc.doc_id for doc in docs]
    groups = label_connected_components(ids, build_hamming_adjacency(fingerprints))
    expected = zip(ids, map("{:016x}".format, fingerprints), groups)
    assert sorted(simhash_groups(spark, small_data).collect()) == sorted(expected)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (sum(1 << bit for bit in rng.sample(range(24), 4)) for _ in range(600))
    hashes = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(
        list(zip(signed, range(len(hashes)))), "node BIGINT, id BIGINT"
    )
    links = find_fingerprint_links(nodes.select("node"), max_distance=3, max_bucket=64)
    actual = with_component_ids(nodes, links).orderBy("id").collect()
    expected = label_connected_components(
        range(len(hashes)), build_hamming_adjacency(hashes)
    )
    assert [row.component_id for row in actual] == expected
    assert 3 < len(set(expected)) < len(hashes)


def test_components_are_merged_across_tasks(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(500, 650)]
    links = spark.createDataFrame(chain + star, "a BIGINT, b BIGINT")
    nodes = spark.range(1002).selectExpr("id AS node", "id")
    actual = dict(
        with_component_ids(nodes, links, 120).select("id", "component_id").collect()
    )
    linked_components = dict.fromkeys(range(151), 0) | dict.fromkeys(
        [*range(500, 650), 1000], 500
    )
    assert actual == {n: n for n in range(1002)} | linked_components


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (3, "the same text again", "a"),
        (2, "The same\ttext again", "b"),
        (2, "The same\ttext again", "b"),
        (None, "the same text again", "c"),
        (None, "something else altogether here", "d"),
        (7, None, "e"),
        (8, "", "f"),
        (9, "one of a kind, this", "g"),
        (9, "only the id is shared", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, key STRING")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.key for row in deduplicated.collect()) == [
        "b",
        "d",
        "e",
        "g",
        "h",
    ]
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0


def test_list_decoding_matches_brute_force():
    code = ProductCodes(count=1, books=3, words=12, width=16)
    products = np.random.default_rng(0).normal(0, 0.15, size=(200, 3, 12))
    sums = np.array(
        [np.add.outer(np.add.outer(a, b), c).ravel() for a, b, c in products]
    )
    expected = np.nonzero(sums >= code.threshold)
    assert sorted(zip(*code.decode(products))) == sorted(zip(*expected))


@pytest.mark.parametrize("dimensions", [2, 64, 700])
def test_pairs_at_cosine_threshold_share_a_filter(dimensions):
    codes = ProductCodes.for_corpus(100_000, dimensions, min_cosine=0.9, miss_rate=1e-3)
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, dimensions, 2))).Q
    first = planes @ [1, 0]
    second = planes @ [0.9, np.sqrt(1 - 0.9**2)]
    shared_hits = set(zip(*codes.passed_filters(first))) & set(
        zip(*codes.passed_filters(second))
    )
    assert len({pair for pair, _ in shared_hits}) >= 995


@pytest.mark.parametrize("dimensions", [2, 64, 700])
def test_sketches_keep_pairs_at_cosine_threshold_and_prune_distant_pairs(dimensions):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(2000, dimensions, 2))).Q
    max_distance = sign_sketches.compute_max_hamming_distance(0.9, miss_rate=1e-6)

    def count_candidate_pairs(cosine: float) -> int:
        first = planes @ [1, 0]
        second = planes @ [cosine, np.sqrt(1 - cosine**2)]
        diff_bits = (sign_sketches.sketch(first) ^ sign_sketches.sketch(second)).view(
            np.uint64
        )
        return int((np.bitwise_count(diff_bits).sum(axis=1) <= max_distance).sum())

    assert count_candidate_pairs(0.9) == 2000 and count_candidate_pairs(0.2) == 0


def test_tiles_are_compared_if_any_sketch_pair_is_within_hamming_distance(spark):
    zeros = [0, 0, 0, 0]
    ones = [-1, -1, -1, -1]
    with_sign_bit = [0, 3, 0, -(2**63)]
    rows = [
        ([zeros], [ones]),
        ([ones, zeros], [with_sign_bit]),
        ([zeros], [[1, 3, 0, -(2**63)]]),
    ]
    tiles = spark.createDataFrame(
        rows, "a ARRAY<ARRAY<BIGINT>>, b ARRAY<ARRAY<BIGINT>>"
    )
    actual = tiles.select(sign_sketches.any_within_hamming_distance("a", "b", bits=3))
    assert [row[0] for row in actual.collect()] == [False, True, False]


def test_hot_filter_is_sent_to_its_shard_once_per_batch():
    nodes = np.arange(100, 150)
    rows = np.array([*range(50), 3, 4])
    filter_ids = np.array([7] * 50 + [0, 4])
    shards = {
        row.pop("share"): row
        for row in _shard_filter_hits(nodes, rows, filter_ids, 3).to_pylist()
    }
    assert shards == {
        0: {"nodes": [103], "numbers": [0]},
        1: {"nodes": [104, 100], "numbers": [4, 7]},
        -101: {"nodes": nodes.tolist(), "numbers": [7] * 50},
    }
    assert _shard_filter_hits(nodes, rows[:0], filter_ids[:0], 3)[
        "nodes"
    ].to_pylist() == [[]]


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    unrelated = rng.normal(size=(150, 32))
    near_threshold = unrelated[:60] + 0.47 * rng.normal(size=(60, 32))
    cluster = unrelated[60] + 0.25 * rng.normal(size=(120, 32))
    vectors = np.vstack(
        [unrelated, near_threshold, cluster, unrelated[:5], cluster[:3]]
    ).astype("f4")
    rows = [(n, vector.tolist(), "") for n, vector in enumerate(vectors)]
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA), tile_size=16
    )

    normed = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = normed @ normed.T >= 0.9
    ids = range(len(vectors))
    groups = label_connected_components(ids, adjacency)
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        groups,
        np.equal(ids, groups).tolist(),
    )
    assert sorted(actual.collect()) == list(expected)


@pytest.mark.parametrize("density", [0.01, 0.04, 0.2, 1])
def test_spanning_links_preserve_connectivity(density):
    for adjacency in np.random.default_rng(4).random((50, 40, 30)) < density:
        (i, j), (rows, columns) = _find_spanning_links(adjacency), np.nonzero(adjacency)
        assert np.array_equal(
            find_local_roots(i, j + 40), find_local_roots(rows, columns + 40)
        )
    assert len(_find_spanning_links(np.ones((40, 30), bool))[0]) == 69


def test_finds_all_links_in_dense_cluster_with_bounded_replication(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # The mean cosine similarity is 0.64, and 300 vectors have a neighbour near the threshold.
    cluster = np.full(64, 0.1) + 0.075 * rng.normal(size=(7700, 64))
    vectors = np.vstack(
        [cluster, cluster[:300] + 0.06 * rng.normal(size=(300, 64))]
    ).astype("f4")
    original_with_members = embeddings._with_members
    member_counts = []

    def spy_with_members(*tables):
        pairs = original_with_members(*tables)
        count_expr = "sum(array_size(left) + coalesce(array_size(right), 0))"
        member_counts.append(pairs.selectExpr(count_expr).first()[0])
        return pairs

    monkeypatch.setattr(embeddings, "_with_members", spy_with_members)
    rows = [(n, vector.tolist(), "") for n, vector in enumerate(vectors)]
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA)
    ).orderBy("vec_id")

    normed = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    degrees = np.hstack(
        [(chunk @ normed.T >= 0.9).sum(axis=1) - 1 for chunk in np.split(normed, 16)]
    )
    assert [
        row.n_links for row in actual.collect()
    ] == degrees.tolist() and degrees.sum() > 200
    assert member_counts[0] <= 12 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
    ] * 2
    invalid += [[-inf, 1.0], [None, None]] * 2
    rows = [(n, vector, "") for n, vector in enumerate(invalid)]
    rows += [
        (20, [1.0, 0.0], ""),
        (20, [1.0, 0.0], ""),
        (None, [3e38, 1.0], ""),
        (21, [1.0], ""),
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    expected = [(n, 0, n, True) for n in [*range(20), 21]]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    actual = map(tuple, find_near_duplicate_vectors(vectors).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert find_near_duplicate_vectors(vectors.limit(0)).count() == 0
