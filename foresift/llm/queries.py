"""Queries that run each operator on the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from foresift.llm.decontamination import find_benchmark_items
from foresift.llm.documents import document_id, in_fold
from foresift.llm.jaccard_join import cluster_near_duplicates
from foresift.llm.language_id import read_pieces, train_language_model
from foresift.llm.length_buckets import assign_bucketed_batches, token_ids
from foresift.llm.lm_scoring import score_documents
from foresift.llm.merkle_manifest import build_merkle_manifest
from foresift.llm.quality_grades import train_grade_model
from foresift.llm.quality_rules import evaluate_quality
from foresift.llm.repeated_spans import remove_repeated_spans
from foresift.llm.source_divergence import audit_sources
from foresift.llm.token_counts import count_tokens
from foresift.llm.token_files import token_checksums, write_token_files
from foresift.llm.tokenizer import resolve_vocabulary_path
from foresift.sources.tables import read_table
from foresift.sources.workspace import resolve_job_folder

TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
JUNK, TOXIC, GOOD = 0, 1, 2


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's predictability with byte- and word-level models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def addressable_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, and read back each document's location, length and checksum."""
    folder = resolve_job_folder(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, resolve_vocabulary_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return token_checksums(spark, folder)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the matched item and the amount of overlap."""
    return find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within each language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map 0/1 labels to a grade (junk, well-formed but toxic, or good), or null if a required label is missing."""
    grade = expr(
        f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 AND toxic = 1 THEN {TOXIC} END"
    )
    return labels.select(
        "doc_id",
        when(expr("quality = 1 AND toxic = 0"), GOOD).otherwise(grade).alias("grade"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected grade and probability of being good."""
    docs = read_table(spark, data_dir, "documents")
    return train_grade_model(
        docs, labels_to_grades(read_table(spark, data_dir, "labels"))
    ).score(docs, min_grade=GOOD)


def length_bucket_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the corpus into padded sequences and assign each a training batch and slot."""
    docs = read_table(spark, data_dir, "documents")
    return assign_bucketed_batches(
        token_ids(docs, resolve_vocabulary_path(TOKENIZER, tokenizer_dir), END_ID)
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in an earlier text, and return removal counts and a checksum of the remainder."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 85% on 4-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=4,
        percent=85,
        count_links=False,
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each text's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_language_model(
        docs.filter(~held_out),
        read_pieces(resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)),
    )
    predictions = docs.select(
        document_id(),
        held_out.alias("held_out"),
        model.prediction(spark).alias("prediction"),
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's vocabulary divergence from other sources in its language, and list its overused terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of the corpus and an inclusion proof for each document."""
    return build_merkle_manifest(read_table(spark, data_dir, "documents")).drop(
        "copied", "version_root"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed a 2,048-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(vocabulary, tokenizer_dir),
        2048,
    )
