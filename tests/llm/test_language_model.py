"""Test GRU gradients against finite differences and document scores against unigram counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadbeat.llm.gru import END_SYMBOL, Architecture, Network
from roadbeat.llm.jobs import language_model_scores
from roadbeat.llm.language_model import score_documents
from roadbeat.sources.tables import read_table

TINY_ARCHITECTURE = Architecture(hidden=3, classes=3, class_size=4)
DOCS_SCHEMA = "doc_id BIGINT, text STRING, row STRING"


@pytest.fixture
def network():
    n_weights = len(
        TINY_ARCHITECTURE.initial_weights(np.ones(TINY_ARCHITECTURE.symbols))
    )
    return Network(
        TINY_ARCHITECTURE, np.random.default_rng(0).normal(0, 0.7, n_weights)
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, TINY_ARCHITECTURE.symbols, (2, 6, 5))
    state = rng.normal(0, 0.5, (5, TINY_ARCHITECTURE.hidden))
    loss, gradient, _ = network.gradient(inputs, targets, state)
    perturbed = (
        Network(TINY_ARCHITECTURE, network.flat + step)
        for step in 1e-7 * np.eye(len(network.flat))
    )
    numerical_gradient = [
        (net.gradient(inputs, targets, state)[0] - loss) / 1e-7 for net in perturbed
    ]
    assert gradient == pytest.approx(np.array(numerical_gradient), abs=1e-5)


def test_next_symbol_probabilities_sum_to_one(network):
    texts = [[5, 9, symbol] for symbol in range(TINY_ARCHITECTURE.symbols)] + [[5, 9]]
    *extended_scores, prefix_score = network.log_likelihoods(
        np.concatenate(texts), np.array([*map(len, texts)])
    )
    assert np.exp(np.array(extended_scores) - prefix_score).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(network):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, TINY_ARCHITECTURE.symbols, n), END_SYMBOL)
        for n in (0, 9000, 3, 40, 40, 700)
    ]
    batch_scores = network.log_likelihoods(
        np.concatenate(texts), np.array([*map(len, texts)])
    )
    for text, score in zip(texts, batch_scores):
        targets = text[:, None]
        loss = network.gradient(
            np.roll(targets, 1), targets, np.zeros((1, TINY_ARCHITECTURE.hidden))
        )[0]
        assert score == pytest.approx(-loss * len(text))


def test_counts_and_base_scores_match_unigram_reference(spark):
    texts = [
        None,
        "",
        " \t",
        "The the THE É é",
        "a\u00a0b c\x0bd",
        "x" * 300 + " rare",
        "the end",
    ]
    texts += [
        " ".join(f"w{n * n % (n // 3 + 5)}" for n in range(size))
        for size in (50, 400, 9000)
    ]
    rows = [(n, text, "") for n, text in enumerate(texts * 2 + ["unseen the unseen"])]
    rows += [rows[4], (None, "the", "")]
    held_out = col("doc_id") % 3 == 2
    scored = score_documents(
        spark.createDataFrame(rows, DOCS_SCHEMA), held_out, max_common_words=500
    )

    tokenized = [
        (n, [*(text or "").encode().lower().split(), None]) for n, text, _ in rows
    ]
    counts = Counter(
        t for n, tokens in tokenized if n is not None and n % 3 != 2 for t in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    actual = {row.doc_id: row for row in scored.collect()}
    assert scored.count() == len(rows)
    for n, tokens in tokenized:
        n_known = sum(token in counts for token in tokens)
        assert actual[n][1:5] == (
            n is None or n % 3 == 2,
            len(tokens),
            n_known,
            counts.total(),
        )
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert (
            actual[n].base_score == pytest.approx(base_score)
            and -math.inf < actual[n].score < 0
        )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data):
    scores = language_model_scores(spark, data).where("held_out").toPandas()
    assert (scores.score.sum() - scores.base_score.sum()) / scores.n_tokens.sum() > 0.3


def test_scores_are_independent_of_partitioning(spark, small_data):
    docs = read_table(spark, small_data, "documents")
    first, second = (
        [
            row.score
            for row in sorted(score_documents(df, col("doc_id") % 5 == 0).collect())
        ]
        for df in (docs.repartition(2), docs.repartition(5))
    )
    assert first == pytest.approx(second, rel=1e-6)


def test_handles_empty_training_set(spark):
    docs = spark.createDataFrame([(1, "two words", "")], DOCS_SCHEMA)
    (row,) = score_documents(docs, lit(True), TINY_ARCHITECTURE).collect()
    assert row[2:] == pytest.approx(
        (3, 0, 0, 0.0, -3 * math.log10(TINY_ARCHITECTURE.symbols)), abs=1e-5
    )
    assert score_documents(docs.limit(0), lit(False), TINY_ARCHITECTURE).count() == 0
