"""Test license scanning against a brute-force search and on edited license notices."""

import random
import re

import pytest

from roadbeat.llm.jobs import license_labels
from roadbeat.llm.license_texts import BASE_PHRASES, NOTICES, Template
from roadbeat.llm.licenses import scan_licenses

DOCS_SCHEMA = "doc_id BIGINT, text STRING, words STRING"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase, _ in BASE_PHRASES
        for phrase_words in [split_words(phrase)]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrase_scan_matches_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "cc by nc",
        "CC-BY",
        "nc",
        "under the",
        "MIT_license",
        "apache license",
        "version 2.0",
    ]
    texts = [" ".join(rng.choices([*parts, "é", "\n"], k=n % 40)) for n in range(300)]
    texts += [None, "", "cc by ncé", "cc\u00a0by nc", "x " * 100_000 + "cc by nc"]
    texts.append("cc by nc " * 500)
    rows = [(n, text, "") for n, text in enumerate(texts)]
    rows += [rows[-1], (0, "cc by nc", ""), (None, "cc by nc", ""), (None, None, "")]
    spark.createDataFrame(rows, DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = license_labels(spark, str(tmp_path)).collect()
    expected = [reference_search(doc_id, text) for doc_id, text, _ in rows]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_edited_notice_matches_once_and_reordered_notice_does_not_match(spark):
    notice = [word.decode() for word in split_words(NOTICES[0].text)]
    edited = [
        *notice[:10],
        "acme",
        "inc",
        *notice[10:30],
        *notice[31:40],
        "other",
        *notice[41:],
    ]
    half = len(notice) // 2
    texts = [
        ["a", "b", *edited, "c"],
        notice * 2,
        notice[half:] + notice[:half],
        notice[:half],
    ]
    docs = spark.createDataFrame(
        [(n, " ".join(text), "") for n, text in enumerate(texts)], DOCS_SCHEMA
    )
    matches = [row.matches for row in scan_licenses(docs).orderBy("doc_id").collect()]
    num_words = len(notice)
    assert [(m.start, m.end, m.label) for m in matches[0]] == [
        (2, 2 + len(edited), "mit")
    ]
    assert matches[0][0].similarity == pytest.approx(1 - 4 / num_words)
    assert [(m.start, m.similarity) for m in matches[1]] == [(0, 1.0), (num_words, 1.0)]
    assert matches[2:] == [[], []]
    assert scan_licenses(docs.limit(0)).count() == 0


def min_edit_distance(pattern, words):
    """Return the minimum edit distance between `pattern` and any contiguous span of `words`."""
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_similarity_of_randomly_edited_notices_matches_reference(spark):
    rng, texts, expected = random.Random(0), [], []
    for doc_id in range(600):
        template = NOTICES[doc_id % len(NOTICES)]
        notice = split_words(template.text)
        words = list(notice)
        for _ in range(rng.randrange(len(notice) // 3)):
            pos = rng.randrange(len(words))
            num_deleted = rng.randrange(2)
            words[pos : pos + num_deleted] = rng.choices(
                [b"x", b"the"], k=rng.randrange(2)
            )
        words = [b"the"] * rng.choice([0, 30]) + words + [b"of"] * rng.choice([0, 30])
        texts.append(b" ".join(words).decode())
        similarity = round(1 - min_edit_distance(notice, words) / len(notice), 9)
        expected.append(similarity if similarity >= template.min_similarity else None)
    docs = spark.createDataFrame(
        [(n, text, "") for n, text in enumerate(texts)], DOCS_SCHEMA
    )
    actual = [
        max((round(m.similarity, 9) for m in template_matches), default=None)
        for row in scan_licenses(docs, NOTICES).orderBy("doc_id").collect()
        for template_matches in [
            [m for m in row.matches if m.template == row.doc_id % len(NOTICES)]
        ]
    ]
    assert actual == expected and 10 < expected.count(None) < 200


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="needs 3"):
        scan_licenses(
            spark.createDataFrame([], DOCS_SCHEMA), [Template("mit", "MIT license")]
        )
