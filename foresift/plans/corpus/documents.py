"""Document jobs for retrieval and review: chunking, truncation, article extraction and discriminative n-grams."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foresift.catalog import job
from foresift.functions.json import parse_json_strict
from foresift.operators.chunking import (
    DEFAULT_SEPARATORS,
    truncate_to_character_budget,
    split_fixed_chunks,
    natural_chunks,
    overlapping_chunks,
)
from foresift.operators.extraction import extract_last_json_ld
from foresift.operators.text_features import distinguishing_ngrams
from foresift.operators.token_chunks import token_chunks
from foresift.sources.files import read_text_files
from foresift.sources.tables import read_table, save_table, spread
from foresift.sources.workspace import resolve_job_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
LIVE_BLOG_SCHEMA = "struct<liveBlogUpdate: array<struct<articleBody: string>>>"


def read_documents(
    spark: SparkSession, data_dir: str, text_files: str | None = None
) -> DataFrame:
    """Read ``doc_id``, ``file_name``, ``source`` and ``text`` from the documents table or a directory of text files.

    If ``text_files`` is set to a glob such as ``*.md``, read the matching files in ``data_dir`` instead of the table.
    """
    if text_files:
        files = read_text_files(spark, data_dir, text_files)
        return files.selectExpr(
            "xxhash64(file_name) AS doc_id", "file_name", "file_name AS source", "text"
        )
    return read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "'doc_' || doc_id || '.md' AS file_name", "source", "text"
    )


@job
def document_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 2000,
    overlap: int = 1000,
    unit: str = "character",
    text_files: str | None = None,
) -> DataFrame:
    """Split documents into fixed-size overlapping chunks and save them with their source for a vector store."""
    documents = spread(
        read_documents(spark, data_dir, text_files).select("doc_id", "source", "text")
    )
    chunks = split_fixed_chunks(documents, "text", size, overlap, unit).select(
        "doc_id", "chunk_no", "start_offset", "source", "chunk_text"
    )
    return save_table(chunks, f"{resolve_job_folder(spark, output_dir)}/chunks")


@job
def recursive_chunks(
    spark: SparkSession, data_dir: str, limit: int = 256, text_files: str | None = None
) -> DataFrame:
    """Split documents into size-limited chunks at line breaks, falling back to spaces and then to any character."""
    return natural_chunks(
        spread(read_documents(spark, data_dir, text_files).select("doc_id", "text")),
        "text",
        limit,
    )


@job
def knowledge_base_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 2000,
    overlap: int = 1000,
    separators: Sequence[str] = DEFAULT_SEPARATORS,
    text_files: str | None = None,
) -> DataFrame:
    """Split documents into overlapping chunks at paragraph, line or word boundaries and save them with their source."""
    documents = spread(
        read_documents(spark, data_dir, text_files).select("doc_id", "source", "text")
    )
    chunks = overlapping_chunks(documents, "text", size, overlap, separators)
    job_dir = resolve_job_folder(spark, output_dir)
    return save_table(
        chunks.select("doc_id", "chunk_no", "source", "chunk_text"),
        f"{job_dir}/knowledge_base",
    )


@job
def token_budget_chunks(
    spark: SparkSession,
    data_dir: str,
    budget: int = 20_000,
    overlap: int = 0,
    group: str = "source",
    vocabulary: str | None = None,
) -> DataFrame:
    """Split each source's concatenated texts into token chunks that fit a summarization model's context window.

    ``group`` can be any document column; use ``doc_id`` to chunk each document separately. A null group name is treated
    as an empty string. ``vocabulary`` is a ``.json`` or ``.tiktoken`` file and defaults to the byte-level BPE
    vocabulary in ``TOKENIZER_DIR``.
    """
    documents = read_table(spark, data_dir, "documents").fillna("", [group])
    vocabulary_path = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return token_chunks(
        documents, "text", group, "doc_id", vocabulary_path, budget, overlap
    )


@job
def corpus_char_budget(
    spark: SparkSession,
    data_dir: str,
    budget: int = 300_000,
    text_files: str | None = None,
) -> DataFrame:
    """Select documents in file name order up to a prompt's character budget, truncating the one that exceeds it."""
    documents = read_documents(spark, data_dir, text_files).select(
        "doc_id", "file_name", "text"
    )
    return truncate_to_character_budget(documents, "file_name", "text", budget)


def extract_live_blog_articles(pages: DataFrame) -> DataFrame:
    """Parse the live blog in each page's JSON-LD, replacing ``html`` with ``n_updates`` and ``article_text``."""
    scripts = pages.withColumn("script", extract_last_json_ld("html"))
    blogs = scripts.withColumn(
        "updates", parse_json_strict("script", LIVE_BLOG_SCHEMA)["liveBlogUpdate"]
    )
    return blogs.selectExpr(
        "* EXCEPT (html, script, updates)",
        "coalesce(array_size(updates), 0) AS n_updates",
        "array_join(updates.articleBody, '') AS article_text",
    )


@job
def class_ngrams(
    spark: SparkSession, data_dir: str, top: int = 50, min_documents: int = 5
) -> DataFrame:
    """Find the unigrams and bigrams that best distinguish high-quality from low-quality documents."""
    labels = read_table(spark, data_dir, "labels").filter("quality IN (0, 1)")
    texts = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text").dropna()
    ).join(labels, "doc_id")
    return distinguishing_ngrams(texts, "text", col("quality") == 1, top, min_documents)
