"""Score whole documents with a GRU language model trained on the corpus.

The model is class-based. The network predicts symbols (word classes): the most frequent words each
have a dedicated symbol, and all other words are hashed into buckets by their last two characters.
Within a symbol, word probabilities come from counts with add-0.5 smoothing, with one extra
pseudo-count reserved for out-of-vocabulary words. The model is therefore a normalized distribution
over the full corpus vocabulary, which remains a distributed table in Spark.

Training makes a single pass over the training tokens, split into rounds. In each round, every task
trains on its own partition of the texts and the resulting weights are averaged.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    xxhash64,
)

from roadbeat.llm.documents import sanitize_text
from roadbeat.llm.gru import END_SYMBOL, WINDOW, Architecture, Network, train
from roadbeat.llm.words import (
    lookup_indices,
    lengths_to_offsets,
    tokenize_whitespace_lowercase,
    iter_text_chunks,
)
from roadbeat.operators.joins import null_safe_join
from roadbeat.workspace import materialize

PSEUDO_COUNT = 0.5
# Only words with a relative frequency of at least 1 / MAX_COMMON_WORDS have their counts broadcast,
# which caps the broadcast at this many words. Counts for rarer words are looked up with a join.
MAX_COMMON_WORDS = 1_000_000
LEARNING_RATES = (0.02, 0.01, 0.005, 0.002)

_MAX_COMMON_WORD_LENGTH = 48
_SUFFIX_CHARS = 2
_TOKENS_PER_TASK = 2_000_000
_UPDATES_PER_TASK = 300
_LANE_BOUNDS = (8, 512)
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_WORD = ""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    architecture: Architecture = Architecture(),
    max_common_words: int = MAX_COMMON_WORDS,
    learning_rates: Sequence[float] = LEARNING_RATES,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Texts are split on ASCII whitespace, A-Z are lowercased, and an end-of-text token is appended;
    a null or empty text has only that token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigram log10
    probability) and ``score`` (model log10 probability) for each row. Duplicate rows are counted
    and preserved, and a null ``held_out`` is treated as true. Without training data, the symbol
    distribution is uniform. Training runs one round per entry in ``learning_rates``.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    counts = materialize(_count_words(texts.filter("NOT held_out")), "word-counts")
    num_tokens, vocab_size = (
        n or 0 for n in counts.agg(F.sum("count"), count("*")).first()
    )
    is_common = (col("word") == _END_WORD) | (
        (col("count") >= num_tokens / max_common_words)
        & (octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    )
    lexicon = _build_lexicon(counts, is_common, architecture.symbols)
    encoded = materialize(_encode(texts, lexicon), "symbols")
    train_df = encoded.filter("NOT held_out")
    weights = _train(
        train_df, num_tokens, architecture, lexicon["masses"], learning_rates
    )

    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    rare_totals = (
        null_safe_join(rare_words, counts.filter(~is_common), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("rare_weight"),
        )
    )
    scored = _score_symbols(encoded, architecture, weights).join(
        rare_totals, "row", "left"
    )
    log_counts = col("log_counts") + coalesce("rare_weight", lit(0.0))
    log_total = math.log10(num_tokens + PSEUDO_COUNT * (vocab_size + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_common") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (col("log_symbols") + log_counts - col("log_masses")).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = tokenize_whitespace_lowercase(chunk["text"])
            counts = np.bincount(words.ids, minlength=len(words.distinct))
            yield pa.record_batch(
                {"word": words.distinct.cast(pa.string()), "count": counts}
            )
            yield pa.record_batch({"word": [_END_WORD], "count": [len(chunk)]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word STRING, count BIGINT"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(counts: DataFrame, is_common: Column, num_symbols: int) -> dict:
    """Return the common ``words`` by descending ``counts``, and per-symbol smoothed ``masses``.

    The first ``own`` words, starting with the end-of-text token, each have a dedicated symbol.
    """
    common = counts.filter(is_common).toArrow()
    is_end = pc.equal(common["word"], _END_WORD)
    end_count = pc.sum(common["count"].filter(is_end)).as_py() or 0
    sort_keys = [("count", "descending"), ("word", "ascending")]
    ranked = common.filter(pc.invert(is_end)).sort_by(sort_keys)
    words = pa.concat_arrays(
        [pa.array([_END_WORD]), *ranked["word"].cast(pa.string()).chunks]
    )
    common_counts = np.concatenate([[end_count], ranked["count"].to_numpy()])

    num_dedicated = min(num_symbols // 2, len(words))
    suffix_bucket = crc32(right("word", lit(_SUFFIX_CHARS))) % (
        num_symbols - num_dedicated
    )
    bucketed_words = counts.filter(~col("word").isin(words[:num_dedicated].to_pylist()))
    bucket_masses = bucketed_words.groupBy(suffix_bucket).agg(
        F.sum(col("count") + PSEUDO_COUNT)
    )
    masses = np.full(num_symbols, PSEUDO_COUNT)
    masses[:num_dedicated] += common_counts[:num_dedicated]
    for bucket, mass in bucket_masses.collect():
        masses[num_dedicated + bucket] += mass
    return {
        "words": words,
        "counts": common_counts,
        "own": num_dedicated,
        "masses": masses,
    }


def _encode(texts: DataFrame, lexicon: dict) -> DataFrame:
    """Encode each text as ``symbols``, with its ``rare_words`` and its common-word score terms.

    ``log_counts`` treats every rare word as unseen. ``row`` is a stable row id once materialized.
    """
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts, num_dedicated, masses = map(
            lexicon_bc.value.get, ("words", "counts", "own", "masses")
        )
        log_counts = np.log10(np.append(counts, 0) + PSEUDO_COUNT)
        log_masses = np.log10(masses)
        for chunk in iter_text_chunks(batches):
            words = tokenize_whitespace_lowercase(chunk["text"])
            ranks = lookup_indices(words.distinct, common)
            suffixes = pc.utf8_slice_codeunits(
                words.distinct, -_SUFFIX_CHARS
            ).dictionary_encode()
            hashes = [
                zlib.crc32(suffix.encode())
                for suffix in suffixes.dictionary.to_pylist()
            ]
            suffix_symbols = num_dedicated + np.array(hashes, np.int64) % (
                len(masses) - num_dedicated
            )
            is_dedicated = (ranks >= 0) & (ranks < num_dedicated)
            symbols = np.where(
                is_dedicated, ranks, suffix_symbols[suffixes.indices.to_numpy()]
            )[words.ids]
            ranks = ranks[words.ids]
            rare_offsets = lengths_to_offsets(ranks < 0)[words.bounds].astype(np.int32)
            rare_words = words.distinct.cast(pa.string()).take(words.ids[ranks < 0])
            doc_symbols = np.split(symbols.astype(np.uint16), words.bounds[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "symbols": [
                        np.append(ids, np.uint16(END_SYMBOL)).tobytes()
                        for ids in doc_symbols
                    ],
                    "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
                    "n_tokens": words.lengths + 1,
                    "n_common": words.lengths
                    - np.diff(rare_offsets)
                    + int(counts[END_SYMBOL] > 0),
                    "log_counts": words.sum_by_text(log_counts[ranks])
                    + log_counts[END_SYMBOL],
                    "log_masses": words.sum_by_text(log_masses[symbols])
                    + log_masses[END_SYMBOL],
                }
            )

    schema = """doc_id BIGINT, held_out BOOLEAN, symbols BINARY, rare_words ARRAY<STRING>,
        n_tokens BIGINT, n_common BIGINT, log_counts DOUBLE, log_masses DOUBLE"""
    return texts.mapInArrow(encode_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _to_symbol_stream(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint16)


def _train(
    encoded: DataFrame,
    num_tokens: int,
    architecture: Architecture,
    masses: np.ndarray,
    learning_rates: Sequence[float],
) -> np.ndarray:
    """Run one training round per learning rate and return the final weights."""
    num_rounds = len(learning_rates)
    num_tasks = max(math.ceil(num_tokens / num_rounds / _TOKENS_PER_TASK), 1)
    batch_size = int(
        np.clip(
            num_tokens / num_rounds / num_tasks / WINDOW / _UPDATES_PER_TASK,
            *_LANE_BOUNDS,
        )
    )
    weights = architecture.initial_weights(masses)
    for round_index, learning_rate in enumerate(learning_rates):
        round_df = encoded.filter(
            pmod(xxhash64("doc_id", "log_counts"), lit(num_rounds)) == round_index
        )
        # Shuffle the texts so that no single source or group of duplicates dominates a task.
        # Partitioning and sorting by hash makes the model independent of the input partitioning.
        hashed = round_df.select(
            "symbols", xxhash64("symbols", "doc_id").alias("ticket")
        )
        partition_id = pmod("ticket", lit(num_tasks)).cast("int")
        shuffled = hashed.repartitionById(num_tasks, partition_id).sortWithinPartitions(
            "ticket"
        )
        weights = _train_round(
            shuffled, architecture, weights, batch_size, learning_rate
        )
    return weights


def _train_round(
    round_df: DataFrame,
    architecture: Architecture,
    weights: np.ndarray,
    batch_size: int,
    learning_rate: float,
) -> np.ndarray:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(architecture, weights.copy())
        if tokens_seen := train(
            network, map(_to_symbol_stream, batches), batch_size, learning_rate
        ):
            indices = np.arange(len(weights), dtype=np.int32)
            seen_column = np.full(len(weights), float(tokens_seen))
            yield pa.record_batch(
                {"place": indices, "weight": network.flat, "seen": seen_column}
            )

    task_weights = round_df.mapInArrow(
        train_partition, "place INT, weight FLOAT, seen DOUBLE"
    )
    weighted_mean = F.sum(col("weight") * col("seen")) / F.sum("seen")
    averaged = (
        task_weights.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
    )
    updated = weights.copy()
    updated[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return updated


def _score_symbols(
    encoded: DataFrame, architecture: Architecture, weights: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with ``log_symbols``, the log10 probability of the symbol sequence."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(architecture, weights)
        for batch in batches:
            scores = network.log_likelihoods(
                _to_symbol_stream(batch), batch["n_tokens"].to_numpy()
            )
            log10_probs = pa.array(scores / math.log(10))
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", log10_probs
            )

    input_df = encoded.drop("rare_words")
    schema = input_df.drop("symbols").withColumn("log_symbols", lit(0.0)).schema
    return input_df.mapInArrow(score_partition, schema)
