"""Helpers for the shared document schema: an integer ``doc_id`` and a ``text`` column.

Ids may be null or duplicated. Other columns are ignored regardless of name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``document_key`` appears in the ``key`` column of ``excluded_keys``."""
    return docs.join(
        excluded_keys, document_key(docs) == excluded_keys["key"], "left_anti"
    )
