"""Jobs that run the operators on the tables in a data directory, with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from roadbeat.llm import toxicity
from roadbeat.llm.alignment import align_documents, with_link_support
from roadbeat.llm.bpe import DEFAULT_VOCABULARY, encode_documents
from roadbeat.llm.decontamination import flag_contaminated
from roadbeat.llm.embeddings import find_near_duplicate_vectors
from roadbeat.llm.encoders import tokenizer_path
from roadbeat.llm.language_model import score_documents
from roadbeat.llm.license_texts import BASE_PHRASES, TEMPLATES
from roadbeat.llm.licenses import scan_licenses
from roadbeat.llm.packing import split_documents, pack_pieces
from roadbeat.llm.pii import replace_personal_data
from roadbeat.llm.simhash import find_near_duplicate_groups
from roadbeat.llm.url_filters import (
    BLOCKED_WORDS,
    classify_urls,
    read_block_list,
    create_rule_table,
    create_word_block_list,
)
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.sources.folders import exists
from roadbeat.sources.tables import read_table

SURROGATE_KEY_SETTING = "spark.roadbeat.surrogate.secret"
# Surrogates generated with this key are reproducible, but open to dictionary attacks.
PUBLIC_SURROGATE_KEY = "roadbeat"

PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

BLOCK_LIST_FOLDER = "block_lists"
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# DuckDB SQL equivalent of url_verdicts for a data directory without block lists.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT page_id, host, path, domain || prefix AS rule, verdict,
        list_intersect(regexp_extract_all(host, '[a-z]+'), {list(BLOCKED_WORDS)}) AS words,
        list_max([struct_pack(size := length(word), word) FOR word IN words]).word AS longest
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(domain || prefix) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(longest IS NULL, 'allow', 'block')) AS verdict,
    'word:' || longest AS listed_as
FROM fitted
"""

_log = logging.getLogger(__name__)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, modulo ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for surrogates, falling back to the public key with a warning."""
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        _log.warning(
            "%s is not set, so surrogates use a public key.", SURROGATE_KEY_SETTING
        )
    return key or PUBLIC_SURROGATE_KEY


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels table, holding out a quarter for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(2, 4)))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    scored = _read_documents(spark, data_dir).select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        toxicity.toxicity_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions and the positions of its base phrase matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    encoded = encode_documents(_read_documents(spark, data_dir), with_decoded=True)
    ids_csv = array_join(col("token_ids").cast("ARRAY<STRING>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, and report the entity count and kinds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = replace_personal_data(
        docs, get_surrogate_key(spark), spans_column="spans"
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        size("spans").cast("long").alias("n_entities"),
        array_join(array_sort(array_distinct("spans.kind")), ",").alias("kinds"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, and report the deciding rule or block list entry.

    Any text files in the data directory's ``block_lists`` folder extend the built-in blocked words.
    """
    block_list = create_word_block_list(spark)
    block_list_dir = f"{data_dir}/{BLOCK_LIST_FOLDER}"
    if exists(spark, block_list_dir):
        block_list = block_list.union(read_block_list(spark, block_list_dir))
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, create_rule_table(spark, URL_RULES), block_list)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    return score_documents(_read_documents(spark, data_dir), held_out=in_fold(1, 5))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def alignment_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and summarise groups and links."""
    paths = map(tokenizer_path, (DEFAULT_VOCABULARY, PIECE_VOCABULARY))
    digests = align_documents(_read_documents(spark, data_dir), *paths).select(
        "doc_id",
        size("a_ids").cast("long").alias("n_a"),
        size("b_ids").cast("long").alias("n_b"),
        coalesce(array_max("a_groups") + 1, lit(0)).cast("long").alias("n_groups"),
        when(col("notation") == "", "")
        .otherwise(sha2("notation", 256))
        .alias("digest"),
        "links",
    )
    return (
        with_link_support(digests)
        .withColumn("groups_sha256", col("digest"))
        .drop("digest")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's position and checksum."""
    docs = _read_documents(spark, data_dir)
    path = tokenizer_path(DEFAULT_VOCABULARY)
    pieces = split_documents(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    with_checksums = pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)
