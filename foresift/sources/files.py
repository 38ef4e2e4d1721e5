"""I/O for delimited, JSON Lines and plain text files at local paths or Hadoop-compatible URIs."""

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    encode,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    substring_index,
    transform,
    translate,
)
from pyspark.sql.types import StringType, StructType

from foresift.functions import deduplicate_names
from foresift.operators.ordered import row_numbers
from foresift.sources.tables import require_columns

# RFC 4180: a header line, and quotes doubled inside quoted fields.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"'}
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
SINGLE_BYTE_ENCODING = "ISO-8859-1"


def clean_name(name: str) -> str:
    """Sanitize a column name to avoid quoting: trim non-word characters and replace inner runs of them with ``_``."""
    return re.sub(r"\W+", "_", re.sub(r"^\W+|\W+$", "", name)) or "column"


def clean_column_names(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_name` to every column, adding a numeric suffix to resolve name collisions."""
    return df.toDF(*deduplicate_names(map(clean_name, df.columns)))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read CSV with a header. Without a ``schema`` the types are inferred, which requires a second pass.

    Multiline fields are supported, so each file is read by a single task. Pass ``multiLine=False`` to make large files
    splittable if they have no quoted line breaks.
    """
    reader_options = {
        **CSV_DIALECT,
        "multiLine": True,
        "inferSchema": schema is None,
        **options,
    }
    return spark.read.options(**reader_options).csv(path, schema=schema)


def _uri_to_escaped_glob(uri: str) -> str:
    """Convert a URI to a glob matching only that file, normalizing Spark's ``file:/`` and ``file:///`` forms."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(re.sub("^file:/+", "file:/", uri)))


def read_mixed_encoding_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fallback_encoding: str = "cp850",
    **options,
) -> DataFrame:
    """Read each CSV file as UTF-8, or with the single-byte ``fallback_encoding`` if it contains invalid UTF-8.

    An initial line scan identifies the non-UTF-8 files. Both encodings use ASCII delimiters and quotes, so files are
    parsed byte by byte and string fields are decoded afterwards. Column names are sanitized.
    """

    def read_raw(paths: str | list[str]) -> DataFrame:
        return clean_column_names(
            read_csv(spark, paths, schema, encoding=SINGLE_BYTE_ENCODING, **options)
        )

    raw_df = read_raw(path)
    string_cols = [
        field.name for field in raw_df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return raw_df
    non_utf8_df = (
        spark.read.text(path)
        .filter(~is_valid_utf8("value"))
        .select("_metadata.file_path")
        .distinct()
    )
    non_utf8_files = {_uri_to_escaped_glob(uri) for uri, in non_utf8_df.collect()}
    high_bytes = bytes(range(128, 256))
    char_mapping = high_bytes.decode(SINGLE_BYTE_ENCODING), high_bytes.decode(
        fallback_encoding, errors="replace"
    )
    decoders = [
        (
            set(map(_uri_to_escaped_glob, raw_df.inputFiles())) - non_utf8_files,
            lambda name: encode(name, SINGLE_BYTE_ENCODING),
        ),
        (non_utf8_files, lambda name: translate(name, *char_mapping)),
    ]
    decoded_dfs = [
        read_raw(sorted(files)).withColumns(
            {name: decode(name).cast("string") for name in string_cols}
        )
        for files, decode in decoders
        if files
    ]
    return reduce(DataFrame.unionByName, decoded_dfs or [raw_df])


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    code_page: str | None = None,
    **options,
) -> None:
    """Write fully quoted CSV with a header, in UTF-8 or a single-byte ``code_page`` that must cover every character."""
    if code_page:
        high_bytes = bytes(range(128, 256))
        char_mapping = high_bytes.decode(
            code_page, errors="replace"
        ), high_bytes.decode(SINGLE_BYTE_ENCODING)
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        df = df.withColumns(
            {name: translate(df[name], *char_mapping) for name in string_cols}
        )
        options["encoding"] = SINGLE_BYTE_ENCODING
    df.write.mode(mode).options(
        **{**CSV_DIALECT, **PRESERVE_WHITESPACE_OPTIONS, "quoteAll": True, **options}
    ).csv(path)


def read_records(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    required_cols: Sequence[str] = (),
) -> DataFrame:
    """Read JSON Lines or CSV without a predefined schema and validate that ``required_cols`` are present."""
    if file_format not in ("json", "csv"):
        raise ValueError(
            f"Records come as 'json' lines or 'csv', not as {file_format!r}."
        )
    records_df = (
        spark.read.json(path)
        if file_format == "json"
        else read_csv(spark, path, inferSchema=False)
    )
    require_columns(records_df, required_cols, path)
    return records_df


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text with one row of whitespace-delimited numbers per line.

    Returns ``file_name``, ``line_no`` (1-based, excluding blank lines) and ``values``. Non-numeric tokens
    become null.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        regexp_extract_all("value", lit(r"\S+"), 0).alias("entries"),
    )
    numbered_df = row_numbers(
        lines_df.filter(size("entries") > 0),
        ["file_name"],
        ["block", "arrival"],
        "line_no",
    )
    return numbered_df.select(
        "file_name",
        "line_no",
        transform("entries", lambda token: token.try_cast("double")).alias("values"),
    )


def read_text_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read each file in a folder as a (``file_name``, ``text``) row, skipping unreadable and non-UTF-8 files."""
    reader = spark.read.format("binaryFile")
    files_df = reader.options(
        pathGlobFilter=pattern, ignoreCorruptFiles=True, ignoreMissingFiles=True
    ).load(path)
    text_df = files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("text"),
    )
    return text_df.filter(is_valid_utf8("text"))
