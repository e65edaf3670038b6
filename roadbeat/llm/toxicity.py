"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic text.

A text's evidence is its length-normalized log-likelihood ratio under the two models. A logistic
calibration curve, fitted on held-out examples, converts the evidence to a probability.

Both classes share most of their vocabulary, and with few toxic examples the sampling noise in
shared words would outweigh the signal. The vocabulary is therefore limited to units that are
significantly more frequent in toxic text: words, stems of rare words, and two-word phrases whose
words are harmless alone. All other words map to a single symbol, within which both classes share a
distribution that cancels out. Units are selected by continuation count (the number of distinct
preceding words), which duplicated text cannot inflate.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    sqrt,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadbeat.llm.documents import sanitize_text
from roadbeat.llm.kneser_ney import OTHER_SYMBOL, KneserNey, fit_classes
from roadbeat.llm.words import (
    Words,
    iter_low_memory_chunks,
    low_memory_ranges,
    tokenize_alphanumeric,
    lookup_indices,
)
from roadbeat.workspace import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

_STEM_LENGTHS = (6, 5, 4)
# A word enters the vocabulary if it is this many times as frequent in toxic text, at this z-score.
_MIN_ODDS_RATIO = 3.0
_Z_SCORE = 3.0
# Phrases far outnumber words, so more of them appear significant by chance.
_PHRASE_Z_SCORE = 4.0
# Pad each text with this many out-of-vocabulary words to stabilize the scores of very short texts.
_PADDING_WORDS = 30
# Prior for the calibration slope, equivalent to assuming that each text has this many words.
_PRIOR_SLOPE = 100.0
_CALIBRATION_FOLDS = 4


class _Occurrences(NamedTuple):
    """Unit matches: ``found`` holds the index into ``units`` for each position in ``starts``."""

    units: pa.Array
    found: np.ndarray
    starts: np.ndarray | slice = slice(None)


@dataclass(frozen=True)
class Likelihoods:
    """The toxic and non-toxic language models and their shared vocabulary.

    Symbol ``i + 1`` is ``vocabulary[i]``: a word, a stem followed by ``*``, or a two-word phrase.
    A phrase's symbol replaces its second word wherever the phrase occurs.
    """

    vocabulary: pa.Array
    toxic: KneserNey
    ordinary: KneserNey

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the per-word log-likelihood ratio (toxic vs. non-toxic) of each text."""
        words = tokenize_alphanumeric(texts)
        previous, symbols = _extract_bigrams(words, self.vocabulary)
        baseline = self._log_ratio(np.array([OTHER_SYMBOL]), np.array([OTHER_SYMBOL]))[
            0
        ]
        in_vocab = np.flatnonzero(previous | symbols)
        excess = np.zeros(len(symbols))
        excess[in_vocab] = (
            self._log_ratio(previous[in_vocab], symbols[in_vocab]) - baseline
        )
        return baseline + words.sum_by_text(excess) / (words.lengths + _PADDING_WORDS)

    def _log_ratio(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        toxic_log_prob = self.toxic.log_probability(previous, symbols)
        return toxic_log_prob - self.ordinary.log_probability(previous, symbols)


@dataclass(frozen=True)
class ToxicityModel:
    """Language models and the calibration curve that maps their evidence to a probability."""

    likelihoods: Likelihoods
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` ids are sampled by hash, each with one full text; this is the only
    limit on model size. Null ids and labels are ignored, texts are deduplicated, and conflicting
    labels resolve to toxic. If either class is missing, the model cannot discriminate and every
    text scores roughly the toxic base rate.
    """
    labeled = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        labeled.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    deduped = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(
        deduped.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )

    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    train_likelihoods = _fit_likelihoods(examples.filter(~is_holdout))
    holdout = (
        examples.filter(is_holdout)
        .select(_compute_evidence(train_likelihoods, col("text")), "toxic")
        .toArrow()
    )
    evidence, is_toxic = (column.to_numpy() for column in holdout.columns)
    return ToxicityModel(
        _fit_likelihoods(examples), *_fit_calibration_curve(evidence, is_toxic)
    )


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability, from 0 to 1, that a text as a whole is toxic.

    Case and punctuation are ignored. Null and empty texts score the same as texts with only
    out-of-vocabulary words. Duplicate rows get the same score.
    """
    logit = (
        model.slope * _compute_evidence(model.likelihoods, sanitize_text(text_col))
        + model.intercept
    )
    return 1 / (1 + exp(-logit))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def _compute_evidence(likelihoods: Likelihoods, text: Column) -> Column:
    @arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            likelihoods.evidence(texts[row_slice])
            for row_slice in low_memory_ranges(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

    return evidence(text)


def _words_to_symbols(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its symbol, falling back to its longest stem, then to ``OTHER_SYMBOL``."""
    symbols = lookup_indices(words, vocabulary).astype(np.int64) + 1
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length in _STEM_LENGTHS:
        stemmed = (
            lookup_indices(
                pc.utf8_replace_slice(words, stem_length, 2**30, "*"), vocabulary
            )
            + 1
        )
        symbols = np.where(
            (symbols == OTHER_SYMBOL) & (lengths > stem_length), stemmed, symbols
        )
    return symbols


def _extract_bigrams(
    words: Words, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current symbol at each word position."""
    phrases = _match_phrase_ends(words, vocabulary)
    symbols = np.where(
        phrases < 0,
        _words_to_symbols(words.distinct, vocabulary)[words.ids],
        phrases + 1,
    )
    return _get_previous_values(symbols, words, OTHER_SYMBOL), symbols


def _match_phrase_ends(words: Words, units: pa.Array) -> np.ndarray:
    """Return the index in ``units`` of the phrase ending at each word, or -1 if there is none."""
    phrase_indices = np.flatnonzero(pc.match_substring(units, " ").to_numpy(False))
    if not len(phrase_indices):
        return np.full(len(words.ids), -1)
    word_ids = lookup_indices(
        pc.split_pattern(units.take(phrase_indices), " ").flatten(), words.distinct
    )
    first, second = word_ids.astype(np.int64).reshape(-1, 2).T
    has_both_words = (first >= 0) & (second >= 0)
    num_distinct = len(words.distinct)
    pair_keys = (
        _get_previous_values(words.ids.astype(np.int64), words, -1) * num_distinct
        + words.ids
    )
    matches = lookup_indices(
        pa.array(pair_keys), pa.array((first * num_distinct + second)[has_both_words])
    )
    return np.append(phrase_indices[has_both_words], -1)[matches]


def _get_previous_values(
    values: np.ndarray, words: Words, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one word, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[words.bounds[:-1][words.lengths > 0]] = fill_value
    return shifted


def _fit_likelihoods(examples: DataFrame) -> Likelihoods:
    word_counts = _count_continuations(
        examples, lambda words: _Occurrences(words.distinct, words.ids)
    )
    word_counts = materialize(word_counts, "continuations")
    min_ratio = _compute_toxic_ratio_threshold(word_counts)
    toxic_words = _collect_units(
        _with_stem_counts(word_counts).filter(
            _wilson_lower_bound(_Z_SCORE) >= min_ratio
        )
    )
    phrase_counts = materialize(
        _find_discriminative_phrases(examples, toxic_words, min_ratio), "phrases"
    )
    vocabulary = pa.concat_arrays([toxic_words, _collect_units(phrase_counts)])
    num_symbols = len(vocabulary) + 1

    def encode_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = pa.array(_words_to_symbols(batch["unit"], vocabulary))
            yield batch.select(["toxic", "ordinary"]).append_column("key", symbols)

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, words in _iter_words_by_class(batches):
            previous, symbols = _extract_bigrams(words, vocabulary)
            bigrams, counts = np.unique(
                previous * num_symbols + symbols, return_counts=True
            )
            yield pa.record_batch(
                {
                    "toxic": counts * is_toxic,
                    "ordinary": counts * (not is_toxic),
                    "key": bigrams,
                }
            )

    schema = "toxic BIGINT, ordinary BIGINT, key BIGINT"
    symbols, *context_counts = _sum_counts_by_key(
        word_counts.union(phrase_counts).mapInArrow(encode_units, schema)
    )
    bigrams, *counts = _sum_counts_by_key(examples.mapInArrow(count_bigrams, schema))
    continuations = [
        np.bincount(symbols, totals, minlength=num_symbols) for totals in context_counts
    ]
    return Likelihoods(vocabulary, *fit_classes(bigrams, counts, continuations))


def _sum_counts_by_key(counts: DataFrame) -> list[np.ndarray]:
    """Sum the counts by ``key`` and return arrays of keys, toxic totals and non-toxic totals."""
    totals = counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    )
    return [column.to_numpy() for column in totals.toArrow().columns]


def _iter_words_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, Words]]:
    for chunk in iter_low_memory_chunks(batches):
        yield True, tokenize_alphanumeric(chunk["text"].filter(chunk["toxic"]))
        yield False, tokenize_alphanumeric(
            chunk["text"].filter(pc.invert(chunk["toxic"]))
        )


def _count_continuations(
    examples: DataFrame, find_units: Callable[[Words], _Occurrences]
) -> DataFrame:
    """Count the distinct words preceding each ``unit`` in ``toxic`` and ``ordinary`` text."""

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, words in _iter_words_by_class(batches):
            units, matches, starts = find_units(words)
            stride = len(units) + 1
            previous_ids = _get_previous_values(
                words.ids.astype(np.int64) + 1, words, 0
            )
            context_ids, unit_ids = np.divmod(
                np.unique(previous_ids[starts] * stride + matches), stride
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, ["", *words.distinct.to_pylist()]), np.uint64
            )
            yield pa.record_batch(
                {
                    "unit": units.take(unit_ids).cast(pa.string()),
                    "context": hashes[context_ids].view(np.int64),
                    "toxic": np.full(len(unit_ids), is_toxic),
                }
            )

    contexts = examples.mapInArrow(
        extract_contexts, "unit STRING, context BIGINT, toxic BOOLEAN"
    ).distinct()
    return contexts.groupBy("unit").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("ordinary")
    )


def _compute_toxic_ratio_threshold(word_counts: DataFrame) -> float:
    """Return the toxic context ratio needed to select a unit, or infinity if a class is missing."""
    toxic_total, ordinary_total = word_counts.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not (toxic_total and ordinary_total):
        return math.inf
    return (
        _MIN_ODDS_RATIO * toxic_total / (_MIN_ODDS_RATIO * toxic_total + ordinary_total)
    )


def _with_stem_counts(word_counts: DataFrame) -> DataFrame:
    """Return the word counts plus a row per stem, summed over the words that share it."""
    stems = (
        when(F.length("unit") > length, concat(substring("unit", 1, length), lit("*")))
        for length in _STEM_LENGTHS
    )
    units = word_counts.withColumn(
        "unit", explode(array_compact(array("unit", *stems)))
    )
    return units.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    )


def _find_discriminative_phrases(
    examples: DataFrame, toxic_words: pa.Array, min_ratio: float
) -> DataFrame:
    """Return continuation counts for word pairs that are discriminative though neither word is.

    Pairs are first counted in the toxic examples. Non-toxic occurrences can only lower a pair's
    score, so the much larger non-toxic set is scanned only for the candidates that pass the
    threshold on their toxic counts alone.
    """

    def find_neutral_word_pairs(words: Words) -> _Occurrences:
        is_neutral = (
            _words_to_symbols(words.distinct, toxic_words)[words.ids] == OTHER_SYMBOL
        )
        ends = np.flatnonzero(
            is_neutral & _get_previous_values(is_neutral, words, False)
        )
        pair_words = (
            words.distinct.take(words.ids[positions]) for positions in (ends - 1, ends)
        )
        pairs = pc.binary_join_element_wise(
            *pair_words, pa.scalar(" ", words.distinct.type)
        )
        pairs = pairs.dictionary_encode()
        return _Occurrences(pairs.dictionary, pairs.indices.to_numpy(), ends - 1)

    is_discriminative = _wilson_lower_bound(_PHRASE_Z_SCORE) >= min_ratio
    candidates = _collect_units(
        _count_continuations(examples.filter("toxic"), find_neutral_word_pairs).filter(
            is_discriminative
        )
    )

    def find_candidate_pairs(words: Words) -> _Occurrences:
        phrase_indices = _match_phrase_ends(words, candidates)
        ends = np.flatnonzero(phrase_indices >= 0)
        return _Occurrences(candidates, phrase_indices[ends], ends - 1)

    return _count_continuations(examples, find_candidate_pairs).filter(
        is_discriminative
    )


def _collect_units(counts: DataFrame) -> pa.Array:
    return pa.array(
        sorted(row.unit for row in counts.select("unit").collect()), pa.string()
    )


def _wilson_lower_bound(z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for a unit's toxic context ratio."""
    successes = col("toxic")
    trials = col("toxic") + col("ordinary")
    spread = sqrt(successes / trials * (trials - successes) + z_score**2 / 4)
    return (successes + z_score**2 / 2 - z_score * spread) / (trials + z_score**2)


def _fit_calibration_curve(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by regularized logistic regression, which always has a solution."""
    features = np.column_stack([evidence * _PRIOR_SLOPE, np.ones(len(evidence))])
    prior = np.array([1.0, np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 9))])
    penalty = np.diag([4.0, 0.5])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - prior
        return (
            np.sum(np.logaddexp(0, logits) - is_toxic * logits)
            + delta @ penalty @ delta / 2
        )

    weights = prior
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - is_toxic) + penalty @ (weights - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            return float(weights[0] * _PRIOR_SLOPE), float(weights[1])
