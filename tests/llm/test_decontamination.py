"""Test the containment search against a brute-force reference implementation."""

import random
import re
from functools import cache

from roadbeat.llm.decontamination import (
    Search,
    drop_contaminated,
    find_candidates,
    find_test_items,
    flag_contaminated,
)
from roadbeat.sources.tables import read_tables

DOCS = "doc_id BIGINT, text STRING, key STRING"
ITEMS = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@cache
def shingles(text, width):
    words = split_words(text)
    return set(zip(*(words[offset:] for offset in range(width))))


def assert_equals_brute_force(docs, items):
    item_rows = [
        (row.item_id, row.text, min(len(split_words(row.text)), 5))
        for row in items.collect()
    ]
    expected = {
        (doc.doc_id, item_id, containment)
        for doc in docs.collect()
        for item_id, text, width in item_rows
        for item_shingles, doc_shingles in [
            (shingles(text, width), shingles(doc.text, width))
        ]
        if item_shingles
        and (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= 0.8
    }
    actual = (
        find_test_items(docs, items)
        .select("key.doc_id", "item_id", "containment")
        .collect()
    )
    assert expected and sorted(actual) == sorted(expected)


def test_finds_benchmark_items_in_sample_data(spark, data):
    assert_equals_brute_force(*read_tables(spark, data, "documents", "benchmark"))


def test_finds_full_and_partial_items_of_any_length_in_long_documents(spark):
    rng = random.Random(0)

    def sample_words(count):
        return [f"w{rng.randrange(5000)}" for _ in range(count)]

    items = [
        sample_words(count) for count in (2, 3, 4, 5, 6, 9, 13, 21, 37, 69, 140, 700)
    ]
    texts = [
        sample_words(rng.choice([0, 7, 3000]))
        + item[: round(fraction * len(item))]
        + sample_words(suffix_length)
        for item in items
        for fraction, suffix_length in (
            (1, 0),
            (1, 20_000),
            (0.9, 50),
            (0.84, 50),
            (0.6, 50),
        )
    ]
    docs = spark.createDataFrame(
        [(n, " ".join(t), "") for n, t in enumerate(texts)], DOCS
    )
    items_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS
    )
    assert_equals_brute_force(docs, items_df)


def test_shared_template_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(0)
    template = "which of the following is the best answer"

    def sample_text(n_words):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))

    items = [f"{template} {sample_text(n % 20 + 2)}" for n in range(1000)]
    texts = [f"{sample_text(40)} {template} {sample_text(40)}" for _ in range(500)]
    texts += [f"{sample_text(9)} {item}" for item in items[:40]] + [
        item[:-1] for item in items[40:80]
    ]
    docs = spark.createDataFrame([(n, text, "") for n, text in enumerate(texts)], DOCS)
    items_df = spark.createDataFrame(list(enumerate(items)), ITEMS)
    assert (
        find_candidates(docs, items_df.toDF("item_id", "item"), Search())[1].count()
        < 500
    )
    assert_equals_brute_force(docs, items_df)


def test_handles_null_duplicate_and_empty_inputs(spark):
    question = "Which is the largest city of España today?"
    items = spark.createDataFrame([(1, question)] * 2 + [(2, None), (3, "?!")], ITEMS)
    leaked_text = "So: WHICH is the largest—city of ESPAÑA, today"
    rows = [
        (1, leaked_text, "a"),
        (1, leaked_text, "b"),
        (1, "?!", "c"),
        (None, leaked_text, "d"),
    ]
    docs = spark.createDataFrame([*rows, (None, None, "e"), (2, "", "f")], DOCS)

    assert sorted(row.key for row in drop_contaminated(docs, items).collect()) == [
        "c",
        "e",
        "f",
    ]
    flagged = flag_contaminated(docs, items).collect()
    assert (
        sorted(row[1:] for row in flagged)
        == [(False, 0, 0.0)] * 3 + [(True, 1, 1.0)] * 3
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 6
    assert flag_contaminated(docs.limit(0), items).count() == 0
