"""Detect license text in documents by diagonal voting, using only DataFrame expressions.

Document word trigrams are hashed and joined to the template trigrams. Each hit votes for its
diagonal: its document position minus its template position. An exact copy puts all its votes on one
diagonal, while insertions and deletions shift later hits slightly, so neighbouring diagonals are
merged. Candidate spans with enough votes are verified by word-level edit distance.

Full texts are read once and never shuffled; each hit carries only its surrounding context.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from roadbeat.llm.documents import document_key
from roadbeat.llm.license_texts import TEMPLATES, Template
from roadbeat.operators.columns import with_column_evaluated_once

GRAM_WORDS = 3
# Templates are broadcast, so cap their total size. All common licenses combined are well below it.
MAX_TEMPLATE_WORDS = 1_000_000
MAX_WORDS_IN_TEMPLATE = 20_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = "ARRAY<STRUCT<template: INT, label: STRING, pattern: ARRAY<STRING>, max_edits: INT>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each row.

    A match has zero-based ``start`` and ``end`` word offsets (end exclusive), its ``template``
    index, ``label`` and ``similarity``. Words are runs of a-z, digits and non-ASCII characters
    after lowercasing A-Z. For templates that allow no edits, every occurrence is reported,
    including overlapping ones. Texts are never truncated; null and empty texts have no words and
    no matches. Duplicate rows are preserved, and empty input gives empty output.
    """
    templates_df = _create_template_table(docs.sparkSession, templates)
    runs = _merge_diagonals(_count_diagonal_hits(docs, templates_df))
    candidates = runs.join(
        broadcast(templates_df.drop("max_edits")), "template", "left"
    )

    length = size("pattern")
    max_edits = col("max_edits")
    # Each edit breaks at most GRAM_WORDS of the template's n-grams (the q-gram lemma).
    has_min_votes = col("votes") >= length - GRAM_WORDS + 1 - GRAM_WORDS * max_edits
    with_context = with_column_evaluated_once(
        candidates, "around", when(has_min_votes, split("strongest.context", " "))
    )
    span = col("span")
    match = struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        "template",
        "label",
        (1 - span["edits"] / length).alias("similarity"),
    )
    scanned = (
        with_column_evaluated_once(
            with_context, "span", when(has_min_votes, _find_best_span())
        )
        .groupBy("key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max(when(isnull("template"), col("votes"))).alias("copies"),
            sort_array(collect_set(when(span["edits"] <= max_edits, match))).alias(
                "matches"
            ),
        )
    )
    with_duplicates = scanned.withColumn(
        "copy", explode(sequence(lit(1), col("copies")))
    )
    return with_duplicates.select("key.doc_id", col("n_words").cast("long"), "matches")


def _create_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for template_id, (label, text, min_similarity) in enumerate(templates):
        words = re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))
        if not GRAM_WORDS <= len(words) <= MAX_WORDS_IN_TEMPLATE:
            raise ValueError(
                f"A template needs {GRAM_WORDS} to {MAX_WORDS_IN_TEMPLATE} words."
            )
        rows.append(
            {
                "template": template_id,
                "label": label,
                "pattern": words,
                "max_edits": int(round((1 - min_similarity) * len(words), 9)),
            }
        )
    if sum(len(row["pattern"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} template words at a time."
        )
    template_array = from_json(lit(json.dumps(rows)), _TEMPLATE_SCHEMA)
    return spark.range(1, numPartitions=1).select(inline(template_array))


def _hash_ngram(words_col: str, position: Column) -> Column:
    return xxhash64(*(get(words_col, position + i) for i in range(GRAM_WORDS)))


def _count_diagonal_hits(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Count n-gram hits per diagonal. A null-template row per document holds its row count."""
    offsets = explode(sequence(lit(0), size("pattern") - GRAM_WORDS)).alias("offset")
    template_ngrams = templates_df.select(
        "template", "max_edits", "pattern", offsets
    ).select(
        "template",
        "max_edits",
        "offset",
        size("pattern").alias("length"),
        _hash_ngram("pattern", col("offset")).alias("gram"),
    )

    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(coalesce(lowercased, lit("")), lit(_WORD_PATTERN), 0)
    tokenized = docs.select(document_key(docs).alias("key"), words.alias("words"))
    last_position = greatest(size("words") - GRAM_WORDS, lit(-1))
    exploded = tokenized.withColumn("place", explode(sequence(lit(-1), last_position)))
    position = col("place")
    doc_ngrams = exploded.withColumn(
        "gram", when(position >= 0, _hash_ngram("words", position))
    )
    joined = doc_ngrams.join(broadcast(template_ngrams), "gram", "left")
    hits = joined.filter("template IS NOT NULL OR place < 0")

    diagonal = position - col("offset")
    context_start = greatest(diagonal - col("max_edits"), lit(0))
    context_end = diagonal + col("length") + col("max_edits")
    context = F.slice("words", context_start + 1, context_end - context_start)
    return hits.groupBy(
        "key",
        size("words").alias("n_words"),
        "template",
        "max_edits",
        diagonal.alias("diagonal"),
        context_start.alias("context_start"),
        array_join(context, " ").alias("context"),
    ).agg(count("*").alias("votes"))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge consecutive diagonals that are at most ``max_edits`` apart into runs."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    with_run_starts = votes.repartition("key").withColumn(
        "opens", gap > col("max_edits")
    )
    with_run_ids = with_run_starts.withColumn("run", count_if("opens").over(window))
    return with_run_ids.groupBy("key", "n_words", "template", "max_edits", "run").agg(
        F.sum("votes").alias("votes"),
        F.max(struct("votes", "diagonal", "context_start", "context")).alias(
            "strongest"
        ),
    )


def _find_best_span() -> Column:
    """Find the span of the context words (``around``) with the fewest ``edits`` from the template.

    Uses banded edit distance: a valid alignment stays within ``max_edits`` of the top-voted
    diagonal, so only that band of the matrix is filled, one anti-diagonal at a time. Even and odd
    diagonals advance by one word on alternate steps. Each cell stores
    ``edits * band_width + starting diagonal``, from which the span's ``start`` is recovered.
    """
    length = size("pattern")
    band_width = 2 * col("max_edits") + 1
    min_diagonal = col("strongest.diagonal") - col("max_edits")
    offset = col("strongest.context_start")

    def update_band(cells: Column, step: Column) -> Column:
        def update_cell(cell: Column, diagonal: Column) -> Column:
            position = shiftright(step - diagonal, 1)
            word = get("around", min_diagonal + diagonal + position - offset)
            match_cost = when(word == get("pattern", position), cell).otherwise(
                cell + band_width
            )
            indel_cost = (
                least(get(cells, diagonal - 1), get(cells, diagonal + 1)) + band_width
            )
            is_active = ((step - diagonal) % 2 == 0) & position.between(0, length - 1)
            return when(is_active, least(match_cost, indel_cost)).otherwise(cell)

        return transform(cells, update_cell)

    def decode_span(cell: Column, diagonal: Column) -> Column:
        return struct(
            floor(cell / band_width).alias("edits"),
            greatest(min_diagonal + cell % band_width, lit(0)).alias("start"),
            least(min_diagonal + diagonal + length, offset + size("around")).alias(
                "end"
            ),
        )

    steps = sequence(lit(0), 2 * length + band_width - 3)
    final_cells = aggregate(steps, sequence(lit(0), band_width - 1), update_band)
    return array_min(transform(final_cells, decode_span))
