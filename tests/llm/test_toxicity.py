"""Test the toxicity classifier on held-out labels and validate its language model distributions."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import when

from roadbeat.llm.jobs import in_fold, toxicity_scores
from roadbeat.llm.kneser_ney import fit_classes
from roadbeat.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from roadbeat.sources.tables import read_table

DOCS = "doc_id BIGINT, text STRING, toxic STRING"
LABELS = "doc_id BIGINT, toxic INT"


def test_class_model_probabilities_are_positive_and_sum_to_one():
    size, rng = 6, np.random.default_rng(0)
    bigrams = rng.permutation(size * size)[:15]
    counts = rng.integers(0, 4, (2, 15))
    continuations = rng.integers(0, 3, (2, size))
    for model in fit_classes(bigrams, list(counts), list(continuations)):
        probabilities = np.exp(
            model.log_probability(*np.divmod(np.arange(size * size), size))
        )
        assert probabilities.min() > 0
        assert probabilities.reshape(size, size).sum(axis=1) == pytest.approx(
            np.ones(size)
        )


def test_held_out_recall_and_false_positive_rate(spark, data):
    scores = toxicity_scores(spark, data).join(
        read_table(spark, data, "labels"), "doc_id"
    )
    held_out = scores.where("held_out").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03
    assert held_out.score.between(0, 1).all()


@pytest.fixture(scope="module")
def model(spark):
    """Fit on synthetic data with a few toxic-only words and near-duplicates of one toxic text."""
    rng = random.Random(0)
    neutral_words = [f"w{n}" for n in range(300)]
    insults = ["blockhead", "numbskull", "numbskulls"]

    def generate_text(is_toxic):
        words = rng.choices(neutral_words, k=80) + rng.choices(insults, k=3 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    examples = [(generate_text(n % 8 == 0), int(n % 8 == 0)) for n in range(400)]
    examples += [(f"{examples[0][0]} {word}", 1) for word in neutral_words[:40]] + [
        (None, 0),
        ("", None),
    ]
    docs = spark.createDataFrame(
        [(n, text, "") for n, (text, _) in enumerate(examples)], DOCS
    )
    labels = [(n, toxic) for n, (_, toxic) in enumerate(examples)] + [
        (None, 1),
        (1, 0),
        (9999, 1),
    ]
    return fit_toxicity(docs, spark.createDataFrame(labels, LABELS))


def test_near_duplicates_do_not_add_neutral_words_to_vocabulary(model):
    assert all(
        term[:4] in ("bloc", "numb")
        for term in model.likelihoods.vocabulary.to_pylist()
    )


def test_drops_only_toxic_documents(spark, model):
    filler = "w1 w2 w3 w4 w5 " * 10
    clean = [None, "", "w7", "never seen before", filler, filler * 20_000]
    toxic = [
        "blockhead " * 40,
        f"BLOCKHEAD!! {filler} numbskull, numbskullery",
        "you blockhead",
    ]
    docs = spark.createDataFrame([(1, text, "") for text in clean + toxic], DOCS)
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert sorted((row.text for row in filtered.collect()), key=str) == sorted(
        clean, key=str
    )


def test_empty_training_set_gives_constant_low_score(spark):
    docs = spark.createDataFrame([(1, "some text", ""), (2, None, "")], DOCS)
    untrained = fit_toxicity(docs.limit(0), spark.createDataFrame([], LABELS))
    scores = {row[0] for row in docs.select(toxicity_score(untrained)).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.3


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    labels = read_table(spark, small_data, "labels")
    flipped = when(in_fold(2, 4), 1 - labels.toxic).otherwise(labels.toxic)
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    folders = small_data, str(tmp_path)
    first, second = (
        sorted(toxicity_scores(spark, folder).collect()) for folder in folders
    )
    assert [row.score for row in first] == pytest.approx(
        [row.score for row in second], abs=1e-9
    )


def test_conflicting_labels_resolve_to_toxic_and_only_example_limit_bounds_vocabulary(
    spark,
):
    insult = "x" * 100
    texts = [f"w{n} {insult}" if n < 30 else f"w{n} v{n} u{n}" for n in range(300)]
    docs = spark.createDataFrame([(n, text, "") for n, text in enumerate(texts)], DOCS)
    labels = [(n, 0) for n in range(300)] + [(n, 1) for n in range(30)]
    full, capped = (
        fit_toxicity(docs, spark.createDataFrame(labels, LABELS), n) for n in (300, 3)
    )
    assert insult in full.likelihoods.vocabulary.to_pylist()
    assert len(capped.likelihoods.vocabulary) == 0


@pytest.fixture(scope="module")
def phrased(spark):
    """Return synthetic examples and a model fitted on them.

    All texts contain "get" and "lost" equally often, but only toxic ones contain "get lost".
    """
    rng = random.Random(1)
    neutral_words = [f"w{n}" for n in range(200)]

    def generate_text(is_toxic):
        words = (
            rng.choices(neutral_words, k=60)
            + (["get lost"] if is_toxic else ["get up", "lost"]) * 3
        )
        words += [f"numbskull{rng.randrange(99)}"] * (is_toxic and rng.random() < 0.5)
        return " ".join(rng.sample(words, len(words)))

    examples = [(generate_text(n % 8 == 0), int(n % 8 == 0)) for n in range(400)]
    docs = spark.createDataFrame(
        [(n, text, "") for n, (text, _) in enumerate(examples)], DOCS
    )
    labels = spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABELS
    )
    return examples, fit_toxicity(docs, labels)


def test_detects_toxic_phrase_made_of_neutral_words(spark, phrased):
    filler = "w1 w2 w3 w4 w5 " * 6
    clean = [
        None,
        "",
        "get",
        "lost",
        f"{filler} get",
        f"lost get w7 lost {filler} get up",
    ]
    toxic = ["Get lost!", f"get lost {filler} GET, LOST"]
    docs = spark.createDataFrame(
        [(1, text, "") for text in clean + toxic], DOCS
    ).coalesce(1)
    assert [row.text for row in drop_toxic(docs, phrased[1]).collect()] == clean


def test_log_likelihood_ratio_matches_reference_kneser_ney(phrased):
    examples = phrased[0]
    likelihoods = phrased[1].likelihoods
    vocabulary = set(likelihoods.vocabulary.to_pylist())
    assert {"get lost", "numbsk*"} <= vocabulary and not {"get", "lost"} & vocabulary

    def lookup_term(previous, word):
        terms = [
            f"{previous} {word}",
            word,
            *(f"{word[:n]}*" for n in (6, 5, 4) if len(word) > n),
        ]
        return next((term for term in terms if term in vocabulary), "")

    def extract_bigrams(text):
        return list(
            pairwise(
                ["", *(lookup_term(*pair) for pair in pairwise(["", *text.split()]))]
            )
        )

    def smooth(counts, term, backoff_prob):
        if not counts:
            return backoff_prob
        return (
            max(counts[term] - 0.75, 0) + 0.75 * len(counts) * backoff_prob
        ) / counts.total()

    bigrams = [Counter(), Counter()]
    contexts = [set(), set()]
    for text, label in examples:
        words = ["", *text.split()]
        phrases = zip(words, map(" ".join, pairwise(words[1:])))
        bigrams[label].update(extract_bigrams(text))
        contexts[label].update(
            pairwise(words), (pair for pair in phrases if pair[1] in vocabulary)
        )
    continuations = [
        Counter(lookup_term("", term) for _, term in pairs) for pairs in contexts
    ]
    pooled_continuations = Counter(term for _, term in bigrams[0] | bigrams[1])

    def bigram_prob(label, previous, term):
        base_prob = smooth(pooled_continuations, term, 1 / (len(vocabulary) + 1))
        successors = Counter(
            {b: n for (a, b), n in bigrams[label].items() if a and a == previous}
        )
        return smooth(successors, term, smooth(continuations[label], term, base_prob))

    def mean_log_ratio(text):
        padded = extract_bigrams(text) + [("", "")] * 30
        return sum(
            math.log(bigram_prob(1, *pair) / bigram_prob(0, *pair)) for pair in padded
        ) / len(padded)

    texts = [
        "",
        "unseen",
        "get lost numbskullery numbskull7",
        *(text for text, _ in examples[:40]),
    ]
    assert likelihoods.evidence(pa.array(texts)) == pytest.approx(
        [mean_log_ratio(text) for text in texts]
    )
