"""Helpers for sanitising, identifying and ordering documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from foresift.functions import quoted
from foresift.sources.workspace import store

# Composite key that identifies a document and defines the document sort order.
IDENTITY_COLUMNS = ["rank", "digest"]
MAX_RANK = 2**63 - 1
DIGEST_BYTES = 16
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def digest(text: Column) -> Column:
    """Return the truncated SHA-256 digest of a text. A cryptographic hash guards against crafted collisions."""
    return unhex(substring(sha2(text, 256), 1, 2 * DIGEST_BYTES))


def identity() -> list[Column]:
    """Return the ``IDENTITY_COLUMNS`` expressions: ``rank`` (the id, nulls last) and ``digest`` (the text's hash)."""
    return [
        coalesce(document_id(), lit(MAX_RANK)).alias("rank"),
        digest(sanitized_text()).alias("digest"),
    ]


def wrap_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid name collisions, and add its identity and ``extra_columns``."""
    return docs.select(
        struct(*map(quoted, docs.columns)).alias("doc"), *identity(), *extra_columns
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string modulo ``n_folds`` is ``fold``. A null id is in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Materialise each distinct ``text`` with its ``digest``, ``n_bytes``, number of ``copies`` and minimum ``rank``.

    ``text_no`` is a unique id, consecutive within each file. Duplicates are combined map-side, before the shuffle.
    """
    rank, _ = identity()
    grouped = docs.select(rank, sanitized_text()).groupBy("text")
    texts = grouped.agg(
        F.min("rank").alias("rank"), count("*").alias("copies")
    ).withColumns(
        {
            "digest": digest(col("text")),
            "n_bytes": octet_length("text"),
            "text_no": monotonically_increasing_id(),
        }
    )
    return store(texts, "zstd")
