"""Corpus pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenize raw documents.

Each stage takes ``(spark, docs, data_dir)``, and all but the last preserve the columns of ``docs``.
Texts are never truncated, and empty input produces empty output. The handling of null, empty and
duplicate rows is documented on the operator that each stage calls.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from roadbeat.llm.bpe import encode_documents
from roadbeat.llm.decontamination import drop_contaminated
from roadbeat.llm.jobs import fit_toxicity_model, get_surrogate_key
from roadbeat.llm.pii import replace_personal_data
from roadbeat.llm.simhash import drop_near_duplicates
from roadbeat.llm.toxicity import drop_toxic
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.sources.tables import read_table
from roadbeat.workspace import run_pipeline


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``data_dir``."""
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    return drop_toxic(repartition_if_small(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` to match the new text."""
    return replace_personal_data(
        docs, get_surrogate_key(spark), length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip ``decoded`` text."""
    encoded = encode_documents(repartition_if_small(docs), with_decoded=True)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", pseudonymise),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each output to the shared directory.

    Only the final output is retained, so no intermediate text containing PII is left behind.
    """
    steps = ((name, partial(stage, spark, data_dir=data_dir)) for name, stage in STAGES)
    return run_pipeline(read_table(spark, data_dir, "documents"), steps)
