"""Document chunking for a vector store, and truncation to a character budget. Lengths are in code points."""

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    btrim,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract_all,
    transform,
    when,
)

from foresift.functions.numeric import ceil_div
from foresift.functions.text import SPACES
from foresift.operators.ordered import running_totals
from foresift.sources.workspace import materialize

MAX_BROADCAST_BUDGET = 1_000_000
# Paragraph, line and word boundaries.
DEFAULT_SEPARATORS = ("\n\n", "\n", " ")

# Regex for one unit of a fixed-size chunk. A word includes its trailing whitespace.
UNIT_PATTERNS = {"character": r"(?s:.)", "word": r"(?:\s*+\S++\s*+)"}


def split_fixed_chunks(
    documents: DataFrame, text: str, size: int, overlap: int, unit: str = "character"
) -> DataFrame:
    """Split ``text`` into chunks of ``size`` characters or words: ``chunk_no``, ``start_offset`` and ``chunk_text``.

    The ``text`` column is dropped. Splitting stops at the first chunk that reaches the end of the document. All chunks
    are extracted in one pass, because a UTF-8 substring would rescan the text from the start for every chunk.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap must be at least 0 and below the size, got {overlap} and {size}."
        )
    step = size - overlap
    unit_pattern = UNIT_PATTERNS[unit]
    length = F.length(text) if unit == "character" else regexp_count(text, lit(r"\S+"))
    n_chunks = greatest(ceil_div(length - overlap, step), lit(1)).cast("int")
    chunks = regexp_extract_all(
        text, lit(rf"\G(?=({unit_pattern}{{1,{size}}}+)){unit_pattern}{{1,{step}}}+"), 1
    )
    other_cols = [name for name in documents.columns if name != text]
    chunked = documents.select(
        *other_cols,
        posexplode(F.slice(chunks, 1, n_chunks)).alias("chunk_no", "chunk_text"),
    )
    return chunked.withColumn("start_offset", col("chunk_no") * step)


def _chunk_text_array(
    texts: pa.Array, splitter: Callable[[str], Iterable[str]]
) -> pa.Array:
    """Return the list of chunks for each text, preserving nulls.

    Python strings use several times the memory of UTF-8, so texts are decoded one at a time.
    """
    data = bytearray()
    chunk_offsets = array("i", [0])
    list_offsets = [0]
    for text in texts:
        for chunk in splitter(text.as_py()) if text.is_valid else ():
            data += chunk.encode()
            chunk_offsets.append(len(data))
        list_offsets.append(len(chunk_offsets) - 1)
    chunks = pa.StringArray.from_buffers(
        list_offsets[-1], pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()), chunks, mask=texts.is_null()
    )


def _compute_split_lengths(
    text: str, separators: Sequence[str], limit: int
) -> list[int]:
    """Split after each occurrence of the first separator and return the segment lengths.

    Oversized segments are split recursively on the remaining separators, and finally every ``limit`` characters.
    """
    if not separators:
        return [min(limit, len(text) - start) for start in range(0, len(text), limit)]
    lengths = []
    for segment in re.split(f"(?<={re.escape(separators[0])})", text):
        if len(segment) > limit:
            lengths += _compute_split_lengths(segment, separators[1:], limit)
        else:
            lengths.append(len(segment))
    return lengths


def _pack_chunks(text: str, separators: Sequence[str], limit: int) -> list[str]:
    end_offsets = list(accumulate(_compute_split_lengths(text, separators, limit)))
    chunks = []
    start = 0
    while start < len(text):
        end = end_offsets[bisect_right(end_offsets, start + limit) - 1]
        chunks.append(text[start:end])
        start = end
    return chunks


def natural_chunks(
    documents: DataFrame, text: str, limit: int, separators: Sequence[str] = ("\n", " ")
) -> DataFrame:
    """Split ``text`` into chunks of at most ``limit`` characters, ending at a separator where possible.

    Replaces ``text`` with ``chunk_no`` and ``chunk_text``. Each boundary depends on all previous chunks, so long
    documents are packed in a Python UDF. Documents that fit in one chunk are not sent to Python, and empty or null
    documents produce no chunks.
    """
    if limit < 1 or not all(separators):
        raise ValueError(
            "Chunks need a limit of at least 1 and separators that are not empty."
        )

    @arrow_udf("array<string>")
    def chunk_udf(texts: pa.Array) -> pa.Array:
        return _chunk_text_array(
            texts, lambda document: _pack_chunks(document, separators, limit)
        )

    is_long = F.length(text) > limit
    chunks = when(is_long, chunk_udf(when(is_long, col(text)))).when(
        col(text) != "", F.array(text)
    )
    other_cols = [name for name in documents.columns if name != text]
    return documents.select(
        *other_cols, posexplode(chunks).alias("chunk_no", "chunk_text")
    )


def _merge_with_overlap(segments: list[str], size: int, overlap: int) -> Iterator[str]:
    """Greedily merge whole segments into chunks of at most ``size`` characters.

    Consecutive chunks share up to ``overlap`` characters, reduced as needed to fit the next segment.
    """
    text = "".join(segments)
    offsets = [0, *accumulate(map(len, segments))]
    start = 0
    while start + size < len(text):
        next_idx = bisect_right(offsets, start + size)
        yield text[start : offsets[next_idx - 1]]
        start = offsets[
            bisect_left(
                offsets, max(offsets[next_idx - 1] - overlap, offsets[next_idx] - size)
            )
        ]
    yield text[start:]


def _split_with_overlap(
    text: str, separators: Sequence[str], size: int, overlap: int
) -> Iterator[str]:
    sep_idx = next(
        (i for i, separator in enumerate(separators) if separator in text), None
    )
    if sep_idx is None:
        yield from _merge_with_overlap(list(text), size, overlap)
        return
    first, *rest = text.split(separators[sep_idx])
    segments = [first, *(separators[sep_idx] + part for part in rest)]
    for is_long, group in groupby(segments, lambda segment: len(segment) >= size):
        if is_long:
            yield from (
                chunk
                for segment in group
                for chunk in _split_with_overlap(
                    segment, separators[sep_idx + 1 :], size, overlap
                )
            )
        else:
            yield from _merge_with_overlap(list(group), size, overlap)


def overlapping_chunks(
    documents: DataFrame,
    text: str,
    size: int,
    overlap: int,
    separators: Sequence[str] = DEFAULT_SEPARATORS,
) -> DataFrame:
    """Split ``text`` into chunks of at most ``size`` characters that share up to ``overlap`` characters.

    Replaces ``text`` with ``chunk_no`` and ``chunk_text``. Text is split before each occurrence of the first matching
    entry in ``separators``, or by character if none match. Segments of ``size`` or more are split recursively on the
    remaining separators, and shorter ones are merged. Chunks are trimmed of whitespace, and empty chunks are dropped.
    Documents shorter than ``size`` are not sent to Python.
    """
    if not 0 <= overlap <= size or size < 1 or not all(separators):
        raise ValueError(
            "Chunks need a size of at least 1, no greater overlap, and separators that are not empty."
        )

    @arrow_udf("array<string>")
    def chunk_udf(texts: pa.Array) -> pa.Array:
        return _chunk_text_array(
            texts,
            lambda document: _split_with_overlap(document, separators, size, overlap),
        )

    chunks = coalesce(
        chunk_udf(when(F.length(text) >= size, make_valid_utf8(text))), F.array(text)
    )
    cleaned = F.filter(
        transform(chunks, lambda chunk: btrim(chunk, lit(SPACES))),
        lambda chunk: chunk != "",
    )
    other_cols = [name for name in documents.columns if name != text]
    return documents.select(
        *other_cols, posexplode(cleaned).alias("chunk_no", "chunk_text")
    )


def truncate_to_character_budget(
    documents: DataFrame, key_col: str, text: str, budget: int
) -> DataFrame:
    """Allocate ``budget`` characters to documents in order of the unique ``key_col``, truncating the last one kept.

    Replaces ``text`` with ``chars_before``, ``kept_chars`` and ``snippet``, which is null once the budget is exhausted.
    Only keys and lengths are sorted; the text is re-read for the few documents that receive part of the budget.
    """
    other_cols = [column for column in documents.columns if column != text]
    lengths = documents.select(
        *other_cols, coalesce(F.length(text), lit(0)).cast("long").alias("_chars")
    )
    allocated = materialize(
        running_totals(lengths, [], [key_col], ["_chars"]).selectExpr(
            *other_cols,
            "_chars_running - _chars AS chars_before",
            f"greatest(least(_chars, {budget} - chars_before), 0) AS kept_chars",
        )
    )
    # Each included document keeps at least one character, so the budget bounds the size of both broadcasts.
    join_hint = broadcast if budget <= MAX_BROADCAST_BUDGET else lambda df: df
    included = documents.join(
        join_hint(allocated.filter("kept_chars > 0").select(key_col, "kept_chars")),
        key_col,
    )
    snippets = included.select(
        key_col,
        col(text).substr(lit(1), col("kept_chars").cast("int")).alias("snippet"),
    )
    snippet = when(col("chars_before") < budget, coalesce("snippet", lit("")))
    return allocated.join(join_hint(snippets), key_col, "left").select(
        *allocated.columns, snippet.alias("snippet")
    )
