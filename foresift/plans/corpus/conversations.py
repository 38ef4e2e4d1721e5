"""Conversation jobs: thread reconstruction, transcript assembly, JSON verdict extraction and sentiment scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    repeat,
    struct,
    try_parse_json,
)

from foresift.catalog import job
from foresift.functions.arrays import ordered_concat
from foresift.functions.text import replace_terms
from foresift.operators.extraction import recover_json
from foresift.operators.graph import connected_components
from foresift.operators.text_features import (
    SentenceScorer,
    lexicon_scorer,
    aggregate_sentence_scores,
)
from foresift.sources.files import read_text_files
from foresift.sources.locations import Location, parquet_tables
from foresift.sources.tables import read_table, save_table, spread
from foresift.sources.workspace import resolve_job_folder

PARAGRAPH_BREAK = "\n\n"
POST_SCHEMA = "post_id long, author_id string, created_at timestamp_ntz, body string, in_response_to long"
POSITIVE_WORDS = ("good", "great", "thanks", "love")
NEGATIVE_WORDS = ("bad", "broken", "slow", "awful")


def build_support_threads(
    posts: DataFrame, desk: str, brand_spellings: Sequence[str], mask: str
) -> DataFrame:
    """Group replies from or mentioning ``desk`` into threads, each as one ``conversation`` with the brand masked."""
    desk_posts = posts.filter((col("author_id") == desk) | col("body").contains(desk))
    thread_members = connected_components(
        desk_posts.selectExpr("post_id AS src", "in_response_to AS dst")
    ).toDF("node", "thread_id")
    masked_posts = posts.select(
        "post_id",
        "created_at",
        replace_terms("body", brand_spellings, mask).alias("body"),
    )
    return (
        thread_members.join(masked_posts, expr("node = post_id"), "left")
        .groupBy("thread_id")
        .agg(
            count("post_id").alias("n_posts"),
            ordered_concat("body", ["created_at", "post_id"], PARAGRAPH_BREAK).alias(
                "conversation"
            ),
        )
    )


@job
def support_threads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    desk: str = "AskVelmoq",
    brand: str = "Velmoq",
    posts: Location | None = None,
) -> DataFrame:
    """Reconstruct a help desk's conversations from reply links and save them as documents with the brand masked.

    Pass ``posts`` to read from CSV files or a catalog table instead of ``data_dir``.
    """
    source = posts or parquet_tables(data_dir, "support_posts")["support_posts"]
    threads = build_support_threads(
        source.read(spark, POST_SCHEMA), desk, [brand, brand.lower()], "AwesomeStore"
    )
    return save_table(threads, f"{resolve_job_folder(spark, output_dir)}/conversations")


def assemble_transcripts(turns: DataFrame) -> DataFrame:
    """Return the transcript, concatenated in ``turn`` order, and the last turn for each ``conv_id``.

    Duplicate turns are shuffled as a single row with a count, then repeated in the transcript.
    """
    turn_counts = turns.groupBy("conv_id", "turn", "text", "role").agg(
        count("*").alias("copies")
    )
    repeated = concat(
        "text",
        repeat(concat(lit(PARAGRAPH_BREAK), "text"), (col("copies") - 1).cast("int")),
    )
    transcripts = turn_counts.groupBy("conv_id").agg(
        F.sum("copies").alias("n_turns"),
        ordered_concat(repeated, ["turn", "text"], PARAGRAPH_BREAK).alias("transcript"),
        F.max(struct("turn", "text", "role")).alias("last"),
    )
    return transcripts.selectExpr(
        "* EXCEPT (last)",
        *(f"last.{name} AS last_{name}" for name in ("turn", "role", "text")),
    )


def assemble_pages(pages: DataFrame) -> DataFrame:
    """Concatenate pages into one ``text`` per ``document``, based on a ``file_name`` such as ``report_12.txt``."""
    pattern = r"([^/]*)_(\d+)(?:\.[^./]*)?\z"
    turns = pages.filter(col("file_name").rlike(pattern)).select(
        regexp_extract("file_name", pattern, 1).alias("conv_id"),
        regexp_extract("file_name", pattern, 2).try_cast("long").alias("turn"),
        col("file_name").alias("role"),
        "text",
    )
    return assemble_transcripts(turns).selectExpr(
        "conv_id AS document",
        "n_turns AS n_pages",
        "last_turn AS last_page",
        "transcript AS text",
    )


@job
def conversation_assembly(
    spark: SparkSession, data_dir: str, page_files: str | None = None
) -> DataFrame:
    """Concatenate the turns of each conversation into one transcript, and keep its latest turn.

    If ``page_files`` is set to a glob such as ``*.txt``, concatenate the ``<document>_<page>`` files in ``data_dir``
    instead.
    """
    if page_files:
        return assemble_pages(read_text_files(spark, data_dir, page_files))
    return assemble_transcripts(read_table(spark, data_dir, "conversations"))


@job
def json_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON verdict from each agent response, where it may be wrapped in code fences or prose."""
    responses = (
        read_table(spark, data_dir, "agent_events")
        .filter("event_type = 'CHUNK'")
        .select("event_id", "delta_text")
        .distinct()
    )
    parsed = responses.select(
        "event_id", recover_json("delta_text").alias("json")
    ).withColumn("verdict", try_parse_json("json"))

    def extract_string_field(field: str) -> str:
        is_string = (
            f"schema_of_variant(try_variant_get(verdict, '$.{field}')) = 'STRING'"
        )
        return f"if({is_string}, try_variant_get(verdict, '$.{field}', 'string'), NULL) AS {field}"

    return parsed.selectExpr(
        "event_id",
        "CASE left(json, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' END AS json_kind",
        extract_string_field("status"),
        extract_string_field("reason"),
        "array_size(try_variant_get(verdict, '$.issues', 'array<variant>')) AS n_issues",
    )


@job
def sentence_sentiment_rollup(
    spark: SparkSession, data_dir: str, scorer: SentenceScorer | None = None
) -> DataFrame:
    """Score sentence sentiment and aggregate it per support post. Uses a lexicon unless ``scorer`` is given."""
    posts = spread(
        read_table(spark, data_dir, "support_posts").select("post_id", "body")
    )
    return aggregate_sentence_scores(
        posts,
        ["post_id"],
        "body",
        scorer or lexicon_scorer(POSITIVE_WORDS, NEGATIVE_WORDS),
    )
