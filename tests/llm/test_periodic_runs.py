"""Test periodic run detection against brute force. The repetitive texts are synthetic."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from roadbeat.llm.ntt import MODULUS, compute_block_mismatches
from roadbeat.llm.periodic_runs import find_periodic_runs, find_runs_in_words
from roadbeat.llm.words import Words
from roadbeat.sources.tables import read_table


def reference_runs(text, min_repeats=4, min_length=6):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        tuple(runs),
        " ".join(w for i, w in enumerate(words) if i not in dropped),
    )


def assert_matches_reference(docs, **settings):
    actual = find_periodic_runs(docs, **settings).collect()
    expected = Counter(
        (doc.doc_id, *reference_runs(doc.text, **settings)) for doc in docs.collect()
    )
    assert (
        Counter((*row[:2], tuple(map(tuple, row.runs)), row[3]) for row in actual)
        == expected
    )


def generate_periodic_words(rng, depth):
    if depth == 0:
        return rng.choices("abA", k=rng.randint(1, 4))
    pattern = generate_periodic_words(rng, depth - 1) + generate_periodic_words(rng, 0)
    run = (pattern * 6)[: rng.randint(3 * len(pattern), 6 * len(pattern))]
    return (
        generate_periodic_words(rng, 0)[1:] + run + generate_periodic_words(rng, 0)[1:]
    )


def table(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id INT, text STRING"
    ).coalesce(2)


@pytest.mark.parametrize("block", [1, 2, 16, 4096])
def test_ntt_computes_exact_sums_of_squared_differences(block):
    symbols = np.random.default_rng(0).integers(0, 2**25, 12 * block)
    sums = compute_block_mismatches(symbols, block)
    assert sums.shape == (block, 10)
    for shift in {0, block // 3, block - 1}:
        squares = (symbols[: 10 * block] - symbols[block + shift :][: 10 * block]) ** 2
        assert (
            sums[shift].tolist()
            == (squares.reshape(10, block).sum(axis=1) % MODULUS).tolist()
        )


def test_modular_collision_does_not_produce_false_run():
    ids = np.array([0, MODULUS] * 5)
    words = Words(range(MODULUS + 1), ids, np.array([0, len(ids)]))
    assert find_runs_in_words(words, 4, 6).tolist() == [[0, 10, 2]]


@pytest.mark.parametrize("settings", [{}, {"min_repeats": 5, "min_length": 1}])
def test_nested_and_overlapping_runs(spark, settings):
    rng = random.Random(0)
    texts = [" ".join(generate_periodic_words(rng, i % 4)) for i in range(400)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(300)]
    assert_matches_reference(table(spark, texts), **settings)


def test_runs_at_and_below_minimum_length_at_any_offset(spark):
    texts = [
        " ".join(
            [
                *(f"x{n}" for n in range(offset)),
                *(str(n % period) for n in range(length)),
            ]
        )
        for period in (*range(1, 19), 31, 32, 33, 64)
        for length in (max(6, 4 * period) - 1, max(6, 4 * period))
        for offset in range(period + 1)
    ]
    assert_matches_reference(table(spark, texts))


def test_runs_match_reference_on_sample_documents(spark, small_data):
    assert_matches_reference(read_table(spark, small_data, "documents"))


def test_edge_case_inputs(spark):
    texts = [None, "", " \t\n", "a a a", "a a a", "é\x0bé\x0cé\ré  é\né"]
    texts.append("a\xa0a\xa0a a\x1fa a a a")
    rows = [(len(text) if text else None, text, 0, 0) for text in texts]
    docs = spark.createDataFrame(
        rows, "doc_id INT, text STRING, runs INT, collapsed INT"
    )
    for df in (docs.coalesce(1), docs.limit(1), docs.limit(0)):
        assert_matches_reference(df)
    with pytest.raises(ValueError, match="fewer than 4"):
        find_periodic_runs(docs, min_repeats=3)


def test_very_long_texts(spark):
    pattern = " ".join(map(str, range(50_001)))
    docs = table(spark, ["la " * 300_000, f"intro {' '.join([pattern] * 4)} outro"])
    assert sorted(find_periodic_runs(docs).collect()) == [
        (0, 300_000, [(0, 300_000, 1)], "la"),
        (1, 200_006, [(1, 200_004, 50_001)], f"intro {pattern} outro"),
    ]
